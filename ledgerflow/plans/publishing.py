"""Prediction outputs and the jobs that build and publish them."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions import amounts
from ledgerflow.functions.small_forest import SmallForest
from ledgerflow.operators import (analysts, decode, features, filings, forecast, outputs, replies as rp,
                                  reports, warehouse)
from ledgerflow.plans import forecasting, modelling
from ledgerflow.session import fresh_dir
from ledgerflow.sources import tables

FORECAST_DDL = "symbol string, predicted_revenue double, predicted_net_income double, predicted_eps double"


def model_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled forest forecasts per symbol; none when there is nothing to train on."""
    try:
        f = forecasting.next_period_forecast(spark, data_dir)
    except forecast.NoTrainingRows:
        return spark.createDataFrame([], FORECAST_DDL)
    return f.select("symbol", "predicted_revenue", "predicted_net_income", "predicted_eps")


def hybrid_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model forecasts overridden by valid numbers from the latest language-model reply."""
    return outputs.hybrid_merge(model_forecasts(spark, data_dir), tables.model_replies(spark, data_dir))


def prompt_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, last four quarters, forecasts, market profile and analyst consensus as JSON."""
    master = warehouse.master_table(tables.messages(spark, data_dir))
    profiles = reports.profile_outcomes(tables.profile_replies(spark, data_dir))
    est = analysts.latest_estimates(tables.analyst_estimates(spark, data_dir))
    return outputs.prompt_context(master, model_forecasts(spark, data_dir), profiles, est)


def write_records(records: DataFrame, path: str) -> DataFrame:
    """Write records as JSON lines and return them read back from the files."""
    records.select(F.col("record").alias("value")).write.mode("overwrite").text(path)
    back = records.sparkSession.read.text(path)
    return back.select(F.get_json_object("value", "$.symbol").alias("symbol"), F.col("value").alias("record"))


def prediction_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One JSON line per symbol: merged forecasts, the selected model and reasoning."""
    merged = hybrid_merge(spark, data_dir)
    selection = modelling.model_selection(spark, data_dir)
    return write_records(outputs.prediction_records(merged, selection), out_dir or fresh_dir(spark, "predictions"))


def forecast_publish_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """From the master table: run the model suite for revenue, choose a model per symbol, take
    its forecast for the symbol's latest quarter, merge language-model replies and publish
    one JSON record per symbol."""
    frame = modelling.model_frame(spark, data_dir)
    outs = modelling.model_outputs(frame).cache()
    selection = modelling.select_models(outs, frame)
    chosen = outs.join(selection.select("symbol", F.col("ml_model_used").alias("model")), ["symbol", "model"])
    latest = chosen.groupBy("symbol").agg(F.max_by("prediction", "qidx").alias("suite_revenue"))
    pooled = model_forecasts(spark, data_dir)
    fc = (latest.join(pooled, "symbol", "full_outer")
          .select("symbol", F.coalesce("suite_revenue", "predicted_revenue").alias("predicted_revenue"),
                  "predicted_net_income", "predicted_eps"))
    merged = outputs.hybrid_merge(fc, tables.model_replies(spark, data_dir))
    return write_records(outputs.prediction_records(merged, selection), out_dir or fresh_dir(spark, "predictions"))


def warehouse_build_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Master table with every quarter between a symbol's first and last (inserted ones
    flagged) and all quarterly features, written as Parquet partitioned by fiscal year."""
    master = warehouse.master_table(tables.messages(spark, data_dir)).cache()
    panel = features.quarterly_feature_panel(master)
    dense = warehouse.fill_missing_quarters(master).select("symbol", "qidx", "fiscal_year", "quarter", "is_missing",
                                                           "revenue_carried")
    table = (dense.join(master.drop("fiscal_year", "quarter"), ["symbol", "qidx"], "left")
             .join(panel, ["symbol", "qidx"], "left"))
    path = out_dir or fresh_dir(spark, "warehouse")
    table.write.mode("overwrite").partitionBy("fiscal_year").parquet(path)
    return spark.read.parquet(path)


ANNUAL_FORECAST_DDL = ("symbol string, predicted_revenue double, predicted_net_income double, predicted_eps double, "
                       "rmse_revenue double, rmse_net_income double, rmse_eps double")


def _fit_symbol(num_trees: int, seed: int):
    targets = forecast.TARGETS

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        sym = pdf["symbol"].iat[0]
        train = pdf[pdf["role"] == "train"]
        test = pdf[pdf["role"] == "test"]
        latest = pdf[pdf["role"] == "latest"]
        out = {"symbol": sym}
        names = {"revenue": "revenue", "netIncome": "net_income", "epsDiluted": "eps"}
        for t in targets:
            out[f"predicted_{names[t]}"] = None
            out[f"rmse_{names[t]}"] = None
        if len(train):
            x = np.vstack(train["features"].to_numpy())
            for t in targets:
                model = SmallForest(num_trees, seed).fit(x, train[t].to_numpy(dtype=float))
                if len(latest):
                    out[f"predicted_{names[t]}"] = float(model.predict(np.vstack(latest["features"].to_numpy()))[0])
                if len(test):
                    err = model.predict(np.vstack(test["features"].to_numpy())) - test[t].to_numpy(dtype=float)
                    out[f"rmse_{names[t]}"] = float(math.sqrt(np.mean(err ** 2)))
        return pd.DataFrame([out])
    return run


def annual_income_rows(replies: DataFrame) -> DataFrame:
    """All income objects of accepted replies requested without a period, under the requested symbol."""
    income = replies.where((F.col("kind") == schemas.SERVICE_KINDS[schemas.INCOME]) & F.col("period").isNull())
    elems = rp.statement_elements(rp.validate_replies(income)).select("requested_symbol", F.to_json("element").alias("object"))
    dec = decode.decode_values(elems, schemas.INCOME, keep=("requested_symbol",), value="object")
    return dec.drop("symbol").withColumnRenamed("requested_symbol", "symbol")


def revenue_forecast_job(spark: SparkSession, data_dir: str, num_trees: int = 200, seed: int = 42) -> DataFrame:
    """Per company, forests on its own lagged annual income figures; next-period forecasts
    and holdout RMSE. Lags and the holdout are Spark windows per symbol; each company's
    three small forests are fitted in the task holding its rows."""
    rows = annual_income_rows(tables.statement_replies(spark, data_dir))
    clean = filings.drop_incomplete(filings.model_inputs(rows)).cache()
    split = forecast.holdout_split(forecast.feature_matrix(filings.lag_features(clean)), seed=seed)
    model_rows = split.select("symbol", "features", *forecast.TARGETS,
                              F.when(F.col("is_test"), "test").otherwise("train").alias("role"))
    latest = filings.latest_features(clean).select(
        "symbol", F.array(*[F.col(c).cast("double") for c in forecast.LAG_INPUTS]).alias("features"),
        *[F.lit(None).cast("double").alias(t) for t in forecast.TARGETS], F.lit("latest").alias("role"))
    fitted = model_rows.unionByName(latest).groupBy("symbol").applyInPandas(_fit_symbol(num_trees, seed),
                                                                            ANNUAL_FORECAST_DDL)
    return fitted.select("*", amounts.money_text("predicted_revenue").alias("revenue_text"),
                         amounts.money_text("predicted_net_income").alias("net_income_text"),
                         amounts.eps_text("predicted_eps").alias("eps_text"))
