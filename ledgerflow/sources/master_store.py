"""The quarterly master table kept up to date from night to night, with a feed of its changes.

A store is a folder with three parts. ``state`` holds the filings in force, dealt to buckets by
symbol; ``changes`` the rows of the feed; ``commits`` one line for each finished run, which names
the buckets that the run wrote anew. A run reads the messages of new nights and the buckets of
their symbols, and writes both parts before its line. Readers follow the lines, so they see a
run whole or not at all, and a run that dies leaves only files that nobody reads.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.operators import master_changes
from ledgerflow.session import stored, use_utc, written

COMMIT = "run string, night date, buckets array<int>, n_buckets int"
CHANGES = ("night date, symbol string, qidx int, change string, changed_fields array<string>, "
           "has_income boolean, has_balance boolean, has_cash boolean")


def _state_schema() -> T.StructType:
    order = [T.StructField("accepted_at", T.TimestampType()), T.StructField("published_at", T.TimestampType()),
             T.StructField("kpartition", T.IntegerType()), T.StructField("koffset", T.LongType())]
    kinds = [T.StructField(kind, T.StructType(order + schemas.numeric_fields(kind))) for kind in master_changes.KINDS]
    return T.StructType([T.StructField("symbol", T.StringType()), T.StructField("qidx", T.IntegerType()), *kinds])


def commits(spark: SparkSession, store: str) -> list[Row]:
    """Finished runs, oldest first: one line for each."""
    lines = stored(spark, f"{store}/commits", COMMIT)
    return sorted(lines.collect(), key=lambda c: c.night) if lines else []


def _filings(spark: SparkSession, store: str, done: list[Row], buckets: set[int] | None = None) -> DataFrame:
    """The filings in force in the given buckets, or in all."""
    newest = {bucket: commit.run for commit in done for bucket in commit.buckets}
    paths = [f"{store}/state/{run}/bucket={bucket}" for bucket, run in newest.items() if buckets is None or bucket in buckets]
    return spark.read.schema(_state_schema()).parquet(*paths) if paths else spark.createDataFrame([], _state_schema())


def _noon_after(night: date) -> datetime:
    return datetime.combine(night + timedelta(days=1), time(12), timezone.utc)


def update(messages: DataFrame, store: str, through: date | None = None, buckets: int = 64) -> bool:
    """Take the nights that the store lacks, up to ``through``; false if they bring no filing.

    A night is taken once, so it must be over by then. ``buckets`` counts for a new store only.
    One run at a time may write to a store.
    """
    spark = messages.sparkSession
    use_utc(spark)
    done = commits(spark, store)
    if done:
        buckets = done[-1].n_buckets
        messages = messages.where(F.col("published_at") >= F.lit(_noon_after(done[-1].night)))
    if through:
        messages = messages.where(F.col("published_at") < F.lit(_noon_after(through)))
    bucket = F.pmod(F.xxhash64("symbol"), F.lit(buckets)).cast("int").alias("bucket")
    new = written(master_changes.newest_by_night(messages), "new-filings")
    night, touched = new.select("night", bucket).agg(F.max("night"), F.collect_set("bucket")).first()
    if night is None:
        return False
    run = f"{night}-{uuid.uuid4().hex[:12]}"
    states = new.unionByName(_filings(spark, store, done, set(touched)), allowMissingColumns=True)
    master_changes.changes(states).write.parquet(f"{store}/changes/{run}")
    master_changes.merged(states).select("*", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{store}/state/{run}")
    spark.createDataFrame([(run, night, sorted(touched), buckets)], COMMIT).coalesce(1).write.mode("append").parquet(f"{store}/commits")
    return True


def change_feed(spark: SparkSession, store: str) -> DataFrame:
    """Every quarter of the master table that a night added or changed."""
    paths = [f"{store}/changes/{commit.run}" for commit in commits(spark, store)]
    return spark.read.schema(CHANGES).parquet(*paths) if paths else spark.createDataFrame([], CHANGES)


def master_table(spark: SparkSession, store: str) -> DataFrame:
    """The master table as of the last night taken."""
    return master_changes.master_rows(_filings(spark, store, commits(spark, store)))
