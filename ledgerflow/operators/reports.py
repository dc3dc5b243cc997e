"""Annual revenue and net income per company, enriched with current market profiles.

The summary is a hash aggregate with partial (map-side) aggregation, so a symbol holding a
large share of the filings is pre-aggregated on every executor before the shuffle. Profiles
are one row per symbol; the left join leaves the join strategy to Spark, which broadcasts the
profile side only while its measured size stays under ``spark.sql.autoBroadcastJoinThreshold``
and otherwise shuffles both sides on ``symbol``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions import amounts, json_fields as jf
from ledgerflow.functions.dates import int_year

ANNUAL_COLUMNS = ["symbol", "fiscalyear", "Total_Revenue_Billions_USD", "Total_NetIncome_Billions_USD"]
REPORT_COLUMNS = ANNUAL_COLUMNS + ["current_market_cap", "current_price"]


def annual_summary(income: DataFrame) -> DataFrame:
    """Sum revenue and net income per (symbol, fiscal year) in billions, two places.

    Every decoded row counts (republished copies and restatements included); a null symbol or
    year forms its own group and an all-null total stays null.
    """
    return (income
            .select("symbol", int_year(F.col("fiscalYear")).alias("fiscalyear"), "revenue", "netIncome")
            .groupBy("symbol", "fiscalyear")
            .agg(amounts.exact_sum("revenue").alias("rev"), amounts.exact_sum("netIncome").alias("ni"))
            .select("symbol", "fiscalyear",
                    amounts.billions(F.col("rev")).alias("Total_Revenue_Billions_USD"),
                    amounts.billions(F.col("ni")).alias("Total_NetIncome_Billions_USD")))


def distinct_symbols(annual: DataFrame) -> DataFrame:
    """The symbols that need a market lookup: distinct, non-null, compared exactly."""
    return annual.select("symbol").where(F.col("symbol").isNotNull()).distinct()


def profile_outcomes(profile_replies: DataFrame) -> DataFrame:
    """Current market cap (plain decimal text) and price per looked-up symbol.

    The outcome of a lookup is its last attempt (equal attempt numbers: the later fetch,
    then the greater body text and status, so the choice never depends on row order). A blank symbol,
    a non-200 status or a body that is not an array starting with an object gives nulls.
    """
    last = (profile_replies
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).cast("int").alias("attempts"),
                 F.max_by(F.struct("status", "body"), F.struct("attempt", "fetched_at", "body", "status")).alias("last")))
    v = jf.parse(F.col("last.body"))
    first = F.try_variant_get(v, "$[0]", "variant")
    usable = ((F.trim(F.col("symbol")) != "") & (F.col("last.status") == 200)
              & jf.is_array(v) & jf.is_object(first))
    cap = jf.member(first, "marketCap")
    price = jf.member(first, "price")
    return last.select(
        "symbol", "attempts",
        F.when(usable, jf.number_text(cap)).alias("current_market_cap"),
        F.when(usable, jf.strict_value(price, T.DoubleType())).alias("current_price"))


def annual_market_summary(annual: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each annual row once, with its symbol's current cap and price (null when absent)."""
    p = profiles.select("symbol", "current_market_cap", "current_price")
    return annual.join(p, "symbol", "left").select(*REPORT_COLUMNS)


def enrichment_coverage(profiles: DataFrame) -> DataFrame:
    """Per looked-up symbol, 1 when a cap (or price) was found, else 0."""
    return profiles.groupBy("symbol").agg(
        F.count("current_market_cap").alias("mc_success"),
        F.count("current_price").alias("price_success"))


def report_order() -> list:
    return [F.col("symbol").asc_nulls_first(), F.col("fiscalyear").desc_nulls_last()]


def report_preview(report: DataFrame, n: int = 20) -> DataFrame:
    """The first n report rows by symbol ascending, year descending, with a 1-based position.

    The limit runs as a distributed top-n; only those n rows are then numbered.
    """
    top = report.orderBy(*report_order()).limit(n)
    w = Window.orderBy(*report_order())
    return top.select(F.row_number().over(w).cast("int").alias("position"), *REPORT_COLUMNS)


def symbol_slice(report: DataFrame, symbol: str) -> DataFrame:
    """One company's years with its current cap and price (exact, case-sensitive match)."""
    return (report.where(F.col("symbol") == F.lit(symbol))
            .select("symbol", "fiscalyear", "current_market_cap", "current_price"))


def busiest_symbol(income: DataFrame) -> DataFrame:
    """A one-row frame holding the symbol with the most rows (ties: smallest symbol)."""
    return (income.where(F.col("symbol").isNotNull()).groupBy("symbol").count()
            .orderBy(F.col("count").desc(), F.col("symbol").asc()).limit(1).select("symbol"))
