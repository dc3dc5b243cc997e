"""Income filings, forecast features and the pooled forest forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import decode, filings, forecast, intervals
from ledgerflow.sources import tables


def income_filings_from(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of every income filing in a message log."""
    income = decode.decode_income(messages, keep=("kpartition", "koffset", "published_at"))
    return filings.latest_income_filings(income, columns)


def _inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.model_inputs(income_filings_from(tables.messages(spark, data_dir), filings.MODEL_INPUTS))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast inputs per income filing, basic EPS under the name epsDiluted."""
    return _inputs(spark, data_dir)


def margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and operating margin of each income filing."""
    return filings.margins(_inputs(spark, data_dir))


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each income filing's date text and its parsed value (null when invalid)."""
    return filings.coerce_date(_inputs(spark, data_dir))


def scale_billions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and net income of each filing in billions, two places."""
    return filings.scale_billions(_inputs(spark, data_dir))


def format_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable money and EPS text for each income filing."""
    return filings.format_amounts(_inputs(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income filings with a valid date, amounts, EPS and margins."""
    return filings.drop_incomplete(_inputs(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous clean row's model values as lag columns."""
    return filings.lag_features(drop_incomplete(spark, data_dir))


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's latest clean values, presented under the lag names."""
    return filings.latest_features(drop_incomplete(spark, data_dir))


def chronological_series(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Clean income rows numbered from 0 per symbol in date order."""
    return filings.chronological_series(drop_incomplete(spark, data_dir), n)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows: the five lagged inputs and the three targets."""
    return forecast.feature_matrix(lag_features(spark, data_dir))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.holdout_split(feature_matrix(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded per-symbol test marking of the model rows (ceil 20%)."""
    return _split(spark, data_dir).select("symbol", "fiscalYear", "period", "is_test")


def _fitted(spark: SparkSession, data_dir: str, num_trees: int = 200, scale_by_symbol: bool = False):
    split = _split(spark, data_dir).cache()
    models = forecast.fit_forests(split.where(~F.col("is_test")), num_trees=num_trees,
                                  scale_by_symbol=scale_by_symbol)
    return split, models


PREDICTION_DDL = ("symbol string, fiscalYear string, period string, target string, actual double, "
                  "predicted double")


def forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of the three pooled forests.

    With no model rows at all there is nothing to predict and the result is empty; test rows
    without any training row are an error.
    """
    split = _split(spark, data_dir).cache()
    if split.isEmpty():
        return spark.createDataFrame([], PREDICTION_DDL)
    models = forecast.fit_forests(split.where(~F.col("is_test")))
    return forecast.forest_regression(split, models)


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE per target of the pooled forests."""
    return forecast.holdout_rmse(forest_regression(spark, data_dir))


def next_period_forecast(spark: SparkSession, data_dir: str, scale_by_symbol: bool = False) -> DataFrame:
    """Formatted next-period forecasts for every symbol with a clean row.

    ``scale_by_symbol`` fits the pooled forests on figures relative to each company's size.
    """
    _, models = _fitted(spark, data_dir, scale_by_symbol=scale_by_symbol)
    return forecast.next_period_forecast(latest_features(spark, data_dir), models)


def forecast_backtest_job(spark: SparkSession, data_dir: str, num_trees: int = 20) -> DataFrame:
    """Errors of next-period forecasts made for every past quarter from earlier filings only.

    Works on the repaired log, in which income numbers are plain JSON.
    """
    lagged = filings.lag_features(_repaired_rows(spark, data_dir))
    return forecast.backtest(forecast.feature_matrix(lagged, more=("date",)), num_trees)


def _repaired_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    log = decode.repaired_log(tables.messages(spark, data_dir))
    return filings.drop_incomplete(filings.model_inputs(income_filings_from(log, filings.MODEL_INPUTS)))


def forecast_intervals(spark: SparkSession, data_dir: str, level: float = 0.8, num_trees: int = 20) -> DataFrame:
    """Next-quarter forecasts with ranges that hold the share ``level`` of the true values.

    Works on the repaired log, as the backtest does.
    """
    return intervals.with_ranges(intervals.scored_in_time(_repaired_rows(spark, data_dir), num_trees), level)


def single_symbol_forecast(spark: SparkSession, data_dir: str, symbol: str | None = None,
                           num_trees: int = 200) -> DataFrame:
    """The single-company forecast: every step restricted to one symbol's income filings.

    By default the symbol with the most income filings (ties: smallest symbol).
    """
    inputs = _inputs(spark, data_dir).cache()
    if symbol is None:
        top = (inputs.groupBy("symbol").count().orderBy(F.col("count").desc(), F.col("symbol"))
               .select("symbol").take(1))
        if not top:
            raise ValueError("no income filings to forecast")
        symbol = top[0]["symbol"]
    own = inputs.where(F.col("symbol") == F.lit(symbol))
    clean = filings.drop_incomplete(own).cache()
    if clean.limit(2).count() < 2:
        raise ValueError(f"{symbol}: fewer than 2 clean income rows, nothing to train on")
    split = forecast.holdout_split(forecast.feature_matrix(filings.lag_features(clean))).cache()
    models = forecast.fit_forests(split.where(~F.col("is_test")), num_trees=num_trees)
    rmse = forecast.holdout_rmse(forecast.forest_regression(split, models))
    wide = (rmse.withColumn("symbol", F.lit(symbol))
            .groupBy("symbol").pivot("target", forecast.TARGETS).agg(F.first("rmse")))
    counts = split.groupBy("symbol").agg(F.sum(F.when(~F.col("is_test"), 1).otherwise(0)).cast("int").alias("n_train"),
                       F.sum(F.when(F.col("is_test"), 1).otherwise(0)).cast("int").alias("n_test"))
    pred = forecast.next_period_forecast(filings.latest_features(clean), models)
    return (pred.join(counts, "symbol").join(wide, "symbol")
            .select("symbol", "n_train", "n_test", "predicted_revenue", "predicted_net_income",
                    "predicted_eps", F.col("revenue").alias("rmse_revenue"),
                    F.col("netIncome").alias("rmse_net_income"), F.col("epsDiluted").alias("rmse_eps")))
