"""Landed input tables, one Parquet dataset per name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import use_utc


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``name`` under ``data_dir``; filters and projections push down.

    All times in the data are UTC and every derived date, day folder and parsed timestamp is
    defined in UTC, so the session time zone is pinned to UTC here, where every job starts.
    """
    use_utc(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # JSON objects that repeat a key still parse
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_messages")


def statement_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_replies")


def companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "companies")


def profile_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_replies")


def price_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_ticks")


def analyst_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "analyst_estimates")


def model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_replies")
