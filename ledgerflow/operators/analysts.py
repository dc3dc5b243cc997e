"""Analyst consensus: each analyst's latest estimate per quarter, averaged per quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUES = [("revenue_estimate", "revenue_consensus"), ("eps_estimate", "eps_consensus"),
          ("net_income_estimate", "net_income_consensus")]


def latest_estimates(estimates: DataFrame) -> DataFrame:
    """Per (symbol, fiscalYear, period, analyst) the latest published row (ties: larger id)."""
    norm = estimates.select("symbol", F.trim("fiscalYear").alias("fiscalYear"),
                            F.upper(F.trim("period")).alias("period"), "analyst", "estimate_id",
                            "published_at", *[c for c, _ in VALUES])
    best = norm.groupBy("symbol", "fiscalYear", "period", "analyst").agg(
        F.max_by(F.struct(*[F.col(c) for c, _ in VALUES]), F.struct("published_at", "estimate_id")).alias("e"))
    return best.select("symbol", "fiscalYear", "period", "analyst", *[F.col("e." + c).alias(c) for c, _ in VALUES])


def consensus(estimates: DataFrame) -> DataFrame:
    latest = latest_estimates(estimates)
    return latest.groupBy("symbol", "fiscalYear", "period").agg(
        F.count(F.lit(1)).cast("int").alias("n_analysts"),
        *[F.avg(c).alias(out) for c, out in VALUES])
