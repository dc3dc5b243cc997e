"""Typed statements, latest filings, the quarterly master table and its features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas
from ledgerflow.operators import decode, features, warehouse
from ledgerflow.session import fresh_dir
from ledgerflow.sources import master_store, tables


def numeric_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income amounts read from numbers or text, with the count of unreadable values."""
    rows = warehouse.cleaned_statements(tables.messages(spark, data_dir), schemas.INCOME,
                                        keep=("kpartition", "koffset"))
    return rows.select("kpartition", "koffset", "symbol", "fiscalYear", "period", "revenue",
                       "grossProfit", "operatingIncome", "netIncome", "eps", "n_failed")


def date_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed dates, standard quarter and quarter index of every statement message."""
    return warehouse.date_normalization(tables.messages(spark, data_dir)).drop("published_at")


def latest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each (topic, symbol, quarter) with its version count."""
    norm = warehouse.date_normalization(tables.messages(spark, data_dir))
    return warehouse.latest_filings(norm, columns=["kpartition", "koffset", "accepted_at"])


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per symbol and quarter combining the latest filing of each statement."""
    return warehouse.master_table(tables.messages(spark, data_dir)).select(*warehouse.MASTER_COLUMNS)


def _master(spark, data_dir):
    return warehouse.master_table(tables.messages(spark, data_dir))


def fill_missing_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense quarters per symbol, inserted ones flagged, revenue carried forward."""
    return warehouse.fill_missing_quarters(_master(spark, data_dir))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.revenue_growth(_master(spark, data_dir))


def eps_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.eps_change(_master(spark, data_dir))


def net_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.net_margin(_master(spark, data_dir))


def debt_to_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.debt_to_equity(_master(spark, data_dir))


def free_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.free_cash_flow(_master(spark, data_dir))


def operating_income_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.operating_income_growth(_master(spark, data_dir))


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.volatility(features.revenue_growth(_master(spark, data_dir)))


def rolling_averages(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    return features.rolling_averages(_master(spark, data_dir), n)


def quarterly_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.quarterly_feature_panel(_master(spark, data_dir))


def model_vectors(spark: SparkSession, data_dir: str, cutoff: float | None = None) -> DataFrame:
    """Standardized feature vectors with training-only statistics."""
    panel = features.quarterly_feature_panel(_master(spark, data_dir)).cache()
    return features.model_vectors(panel, cutoff)


def master_change_feed(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Quarters of the master table that each night added or changed.

    With the ``store`` of an earlier run, only messages of later nights are read.
    """
    store = store or fresh_dir(spark, "master-store")
    master_store.update(decode.repaired_log(tables.messages(spark, data_dir)), store)
    return master_store.change_feed(spark, store)
