"""Filings followed as a stream: the newest one of every quarter, and a forecast for each new one.

Both keep one filing per key in Spark's streaming state and write the keys that a micro-batch
changed to that batch's own folder. Readers take each key's row from its last batch. A batch that
runs again adds equal rows, which changes nothing, and messages may arrive in any order and years late. The state
grows with the number of filings, not of messages; for many companies, let the session keep it
in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import decode, filings, forecast, warehouse
from ledgerflow.session import written

MESSAGE = ("published_at", "kpartition", "koffset")


def follow(state: DataFrame, keys: list[str], out_dir: str, checkpoint: str, prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> DataFrame:
    """Run the aggregate ``state`` over all messages that wait, and return its rows as they now stand.

    ``prepare`` works on the changed rows of each micro-batch before they are written.
    """
    def put(batch: DataFrame, number: int) -> None:
        prepare(batch).write.mode("append").parquet(f"{out_dir}/batch={number}")

    query = state.writeStream.outputMode("update").foreachBatch(put).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    rows = state.sparkSession.read.parquet(out_dir)
    columns = [c for c in rows.columns if c not in [*keys, "batch"]]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch").alias("row")).select(*keys, "row.*")


def newest_filings(messages: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """``warehouse.latest_filings`` of a stream of messages."""
    rows = warehouse.latest_filings(warehouse.date_normalization(messages), columns=["kpartition", "koffset", "accepted_at"])
    return follow(rows, ["topic", "symbol", "qidx"], out_dir, checkpoint)


def stored_forests(log: DataFrame, cutoff: datetime, folder: str) -> forecast.ForestModels:
    """The forests in ``folder``, trained on what was published before ``cutoff`` if it holds none."""
    models = forecast.load_forests(log.sparkSession, folder)
    if not models:
        income = decode.decode_income(log.where(F.col("published_at") < F.lit(cutoff)), keep=MESSAGE)
        clean = filings.drop_incomplete(filings.model_inputs(filings.latest_income_filings(income, filings.MODEL_INPUTS)))
        models = forecast.fit_forests(written(forecast.feature_matrix(filings.lag_features(clean)), "training-rows"))
        models.save(folder)
    return models


def live_forecasts(messages: DataFrame, models: forecast.ForestModels, cutoff: datetime, out_dir: str, checkpoint: str) -> DataFrame:
    """Next-quarter forecasts from each complete income filing published at or after ``cutoff``.

    Of messages that repeat a filing, by company, period and time of acceptance, the first one
    published counts. A filing first published before ``cutoff`` is no new one.
    """
    keys = [*filings.FILING_KEY, "acceptedDate"]
    income = decode.decode_income(messages, keep=MESSAGE).dropna(subset=filings.FILING_KEY)
    clean = filings.drop_incomplete(filings.model_inputs(income, more=("acceptedDate", *MESSAGE)), more=("acceptedDate", *MESSAGE))
    features = F.array(*[F.col(c).cast("double") for c in filings.MODEL_VALUES]).alias("features")
    first = clean.groupBy(*keys).agg(F.min_by(F.struct(*MESSAGE, features), F.struct(*MESSAGE)).alias("first")).select(*keys, "first.*")
    names = {"revenue": "predicted_revenue", "netIncome": "predicted_net_income", "epsDiluted": "predicted_eps"}

    def score(batch: DataFrame) -> DataFrame:
        return models.predict(batch).select(*keys, *MESSAGE, *[F.col("predicted_" + t).alias(name) for t, name in names.items()])

    found = follow(first, keys, out_dir, checkpoint, score).where(F.col("published_at") >= F.lit(cutoff))
    return found.select("kpartition", "koffset", *filings.FILING_KEY, "published_at", *names.values())
