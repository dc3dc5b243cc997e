"""Topic decoding and the annual market report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import decode, reports
from ledgerflow.sources import tables


def decode_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fin.income message decoded into the 40-column income schema, with its offset."""
    return decode.decode_income(tables.messages(spark, data_dir))


def quarterly_income_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income messages decoded after freeing numbers written as np.float64(x), with their count."""
    return decode.repaired_income(tables.messages(spark, data_dir))


def decode_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fin.cashflow message decoded into the 39-column cash-flow schema, with its offset."""
    return decode.decode_cash_flow(tables.messages(spark, data_dir))


def decode_balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fin.balance message decoded into the 61-column balance-sheet schema."""
    return decode.decode_balance_sheet(tables.messages(spark, data_dir))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded income rows serialized back to keyed JSON with null fields omitted."""
    return decode.encode_rows(decode_income(spark, data_dir), schemas.INCOME)


def replay_topic(spark: SparkSession, data_dir: str, topic: str = schemas.TOPICS[schemas.INCOME]) -> DataFrame:
    """Bounded read of one topic, every message including duplicates and malformed ones."""
    return decode.topic_rows(tables.messages(spark, data_dir), topic)


def annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual revenue and net income in billions per symbol and fiscal year."""
    return reports.annual_summary(decode.decode_income(tables.messages(spark, data_dir), keep=()))


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols of the annual summary that need a market lookup."""
    return reports.distinct_symbols(annual_summary(spark, data_dir))


def market_profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current market cap and price per symbol from the landed profile lookups."""
    return reports.profile_outcomes(tables.profile_replies(spark, data_dir))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per looked-up symbol, whether a cap and a price were found."""
    return reports.enrichment_coverage(market_profile_lookup(spark, data_dir))


def annual_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annual summary left-joined to current market profiles: the flagship report."""
    return reports.annual_market_summary(annual_summary(spark, data_dir),
                                         market_profile_lookup(spark, data_dir))


def report_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First n rows of the enriched report by symbol, then year descending."""
    return reports.report_preview(annual_market_summary(spark, data_dir), n)


def symbol_slice(spark: SparkSession, data_dir: str, symbol: str | None = None) -> DataFrame:
    """One company's years, cap and price; by default the company with the most income messages."""
    report = annual_market_summary(spark, data_dir)
    if symbol is not None:
        return reports.symbol_slice(report, symbol)
    income = decode.decode_income(tables.messages(spark, data_dir), keep=())
    chosen = reports.busiest_symbol(income)
    return (report.join(chosen, "symbol", "left_semi")
            .select("symbol", "fiscalyear", "current_market_cap", "current_price"))


def table_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the three decoded statement tables and the annual summary.

    The statement counts come from one aggregate over the topic log (decoding never drops or
    adds a row, so the count equals the message count); every name appears even when empty.
    """
    msgs = tables.messages(spark, data_dir)
    names = {schemas.INCOME: "income", schemas.BALANCE: "balance_sheet", schemas.CASH_FLOW: "cash_flow"}
    wanted = spark.createDataFrame(
        [(schemas.TOPICS[k], names[k], len(schemas.SCHEMAS[k])) for k in names],
        "topic string, table_name string, n_columns int")
    counts = (msgs.where(F.col("topic").isin(*[schemas.TOPICS[k] for k in names]))
              .groupBy("topic").agg(F.count(F.lit(1)).alias("n_rows")))
    stmt = (F.broadcast(wanted).join(counts, "topic", "left")
            .select("table_name", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "n_columns"))
    annual = annual_summary(spark, data_dir).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("annual_summary").alias("table_name"), "n_rows", F.lit(4).alias("n_columns"))
    both = stmt.unionByName(annual)
    return both.select("table_name", "n_rows", "n_columns", (F.col("n_rows") == 0).alias("is_empty"))
