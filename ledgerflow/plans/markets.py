"""Prices, analyst estimates and the streaming jobs over the topic log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import analysts, decode, prices
from ledgerflow.session import fresh_dir
from ledgerflow.sources import tables
from ledgerflow.streaming import filings, ticks, topics


def daily_closes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 checkpoint: str | None = None) -> DataFrame:
    """Daily close per symbol maintained by the trade stream (restart-safe)."""
    root = out_dir or fresh_dir(spark, "daily-closes")
    return ticks.run_daily_closes(spark, data_dir, root, checkpoint or f"{root}/_checkpoint")


def price_volatility(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Trailing n-day sample deviation of close-to-close returns."""
    return prices.price_volatility(prices.daily_closes(tables.price_ticks(spark, data_dir)), n)


def analyst_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each analyst's latest estimate per symbol and fiscal quarter."""
    return analysts.consensus(tables.analyst_estimates(spark, data_dir))


def stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Stream the topic log into typed price, statement and company tables.

    Runs twice against the same checkpoint: the second run finds no new message, which is
    what a restart does.
    """
    root = out_dir or fresh_dir(spark, "stream-ingest")
    ckpt = checkpoint or f"{root}/_checkpoint"
    topics.run_ingest(spark, data_dir, f"{root}/tables", ckpt)
    return topics.run_ingest(spark, data_dir, f"{root}/tables", ckpt)


def raw_lake_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Archive message values by UTC day of their message time, exactly once."""
    root = out_dir or fresh_dir(spark, "raw-lake")
    ckpt = checkpoint or f"{root}/_checkpoint"
    topics.run_raw_archive(spark, data_dir, f"{root}/archive", ckpt)
    return topics.run_raw_archive(spark, data_dir, f"{root}/archive", ckpt)


def newest_filings_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The newest filing of every statement, company and quarter, followed by a stream.

    With the ``out_dir`` of an earlier run, only new messages are read.
    """
    root = out_dir or fresh_dir(spark, "newest-filings")
    return filings.newest_filings(topics.message_stream(spark, data_dir, max_files=1000), f"{root}/filings", f"{root}/progress")


def live_forecast_job(spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 2, 1, tzinfo=timezone.utc),
                      out_dir: str | None = None) -> DataFrame:
    """Next-quarter forecasts for each income filing published since ``cutoff``, from stored forests.

    The first run trains them on what was published before ``cutoff``. With the ``out_dir`` of an
    earlier run, its forests are used and only new messages are read.
    """
    root = out_dir or fresh_dir(spark, "live-forecasts")
    models = filings.stored_forests(decode.repaired_log(tables.messages(spark, data_dir)), cutoff, f"{root}/models")
    stream = decode.repaired_log(topics.message_stream(spark, data_dir, max_files=1000))
    return filings.live_forecasts(stream, models, cutoff, f"{root}/forecasts", f"{root}/progress")
