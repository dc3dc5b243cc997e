"""Quarterly features over the master table, gap-aware.

Look-backs use range frames over the quarter index, so ``rangeBetween(-k, -k)`` reads the
value exactly k quarters earlier and a missing quarter gives null instead of silently using
the quarter before it. All windows are partitioned by symbol, whose size is bounded by the
number of quarters a company has reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import amounts

FEATURES = ["revenue_qoq", "revenue_yoy", "eps_rel_change", "net_margin", "debt_to_equity",
            "op_income_qoq", "op_income_yoy", "revenue_volatility"]


def _wq():
    return Window.partitionBy("symbol").orderBy("qidx")


def prior(c: str, k: int) -> Column:
    """The symbol's value of ``c`` exactly k quarters earlier (null when that row is absent)."""
    return F.first(F.col(c)).over(_wq().rangeBetween(-k, -k))


def growth(c: str, k: int) -> Column:
    return amounts.growth(F.col(c), prior(c, k))


def revenue_growth(master: DataFrame) -> DataFrame:
    return master.select("symbol", "qidx", "revenue", growth("revenue", 1).alias("revenue_qoq"),
                         growth("revenue", 4).alias("revenue_yoy"))


def eps_change(master: DataFrame) -> DataFrame:
    return master.select("symbol", "qidx", "eps",
                         (F.col("eps") - prior("eps", 1)).alias("eps_abs_change"),
                         growth("eps", 1).alias("eps_rel_change"))


def net_margin(master: DataFrame) -> DataFrame:
    return master.select("symbol", "qidx", amounts.ratio("netIncome", "revenue").alias("net_margin"))


def debt_to_equity(master: DataFrame) -> DataFrame:
    return master.select("symbol", "qidx",
                         amounts.ratio("totalDebt", "totalStockholdersEquity").alias("debt_to_equity"))


def free_cash_flow_col() -> Column:
    wide = [F.col(c).cast("decimal(38,0)") for c in ("operatingCashFlow", "capitalExpenditure")]
    derived = (wide[0] - F.abs(wide[1])).try_cast("bigint")
    return F.coalesce(F.col("freeCashFlow"), derived)


def free_cash_flow(master: DataFrame) -> DataFrame:
    return master.select("symbol", "qidx", free_cash_flow_col().alias("free_cash_flow"),
                         F.col("freeCashFlow").isNotNull().alias("is_reported"))


def operating_income_growth(master: DataFrame) -> DataFrame:
    return master.select("symbol", "qidx", growth("operatingIncome", 1).alias("op_income_qoq"),
                         growth("operatingIncome", 4).alias("op_income_yoy"))


def trailing_deviation(c: str, span: int) -> tuple[Column, Column]:
    """Sample deviation of the non-null ``c`` in the last ``span`` quarters, and their count."""
    w = _wq().rangeBetween(1 - span, 0)
    n = F.count(F.col(c)).over(w)
    return F.when(n >= 2, F.stddev_samp(F.col(c)).over(w)), n.cast("int")


def volatility(growth_rows: DataFrame, span: int = 4) -> DataFrame:
    dev, n = trailing_deviation("revenue_qoq", span)
    return growth_rows.select("symbol", "qidx", dev.alias("revenue_volatility"), n.alias("n_obs"))


def rolling_averages(master: DataFrame, n: int = 4) -> DataFrame:
    w = _wq().rangeBetween(1 - n, 0)
    return master.select(
        "symbol", "qidx",
        *[F.avg(c).over(w).alias(c + "_avg_n") for c in ("revenue", "netIncome", "eps")],
        F.count("revenue").over(w).cast("int").alias("n_obs"))


def quarterly_feature_panel(master: DataFrame, n: int = 4) -> DataFrame:
    """Every quarterly feature in one pass; one row per master row."""
    base = master.select(
        "symbol", "qidx",
        growth("revenue", 1).alias("revenue_qoq"), growth("revenue", 4).alias("revenue_yoy"),
        (F.col("eps") - prior("eps", 1)).alias("eps_abs_change"),
        growth("eps", 1).alias("eps_rel_change"),
        amounts.ratio("netIncome", "revenue").alias("net_margin"),
        amounts.ratio("totalDebt", "totalStockholdersEquity").alias("debt_to_equity"),
        free_cash_flow_col().alias("free_cash_flow"),
        growth("operatingIncome", 1).alias("op_income_qoq"),
        growth("operatingIncome", 4).alias("op_income_yoy"),
        F.avg("revenue").over(_wq().rangeBetween(1 - n, 0)).alias("revenue_avg_n"))
    dev, _ = trailing_deviation("revenue_qoq", 4)
    return base.select("symbol", "qidx", "revenue_qoq", "revenue_yoy", "eps_abs_change",
                       "eps_rel_change", "net_margin", "debt_to_equity", "free_cash_flow",
                       "op_income_qoq", "op_income_yoy", dev.alias("revenue_volatility"),
                       "revenue_avg_n")


def qidx_cutoff(rows: DataFrame, column: str = "qidx", q: float = 0.8) -> float | None:
    """Exact q-quantile of a quarter index. Its distinct values are quarters, so the exact
    percentile's value-count map stays small at any row count."""
    r = rows.agg(F.percentile(F.col(column), q).alias("p")).first()
    return None if r is None else r["p"]


def model_vectors(panel: DataFrame, cutoff: float | None = None, features: list[str] = FEATURES) -> DataFrame:
    """Mean-impute and standardize ``features`` with statistics of the training rows only.

    Training rows have qidx at or before ``cutoff`` (default: 80th percentile of qidx); a
    feature with no training value keeps its values and gets 0 where missing. The
    statistics are one small aggregate (a mean and a deviation per feature) brought to the
    driver and applied as literals, so scoring rows never join against anything.
    """
    if cutoff is None:
        cutoff = qidx_cutoff(panel)
    is_train = F.col("qidx") <= F.lit(cutoff) if cutoff is not None else F.lit(False)
    flagged = panel.withColumn("is_train", is_train)
    stats = flagged.where("is_train").agg(
        *[F.avg(c).alias("m_" + c) for c in features],
        *[F.stddev_samp(c).alias("s_" + c) for c in features]).first()
    cols = []
    for c in features:
        m = stats["m_" + c] if stats is not None else None
        s = stats["s_" + c] if stats is not None else None
        x = F.col(c).cast("double")
        if m is None:
            # No training value at all: nothing to centre on, missing values become 0.
            x = F.coalesce(x, F.lit(0.0))
        else:
            x = F.coalesce(x, F.lit(m)) - F.lit(m)
            if s:
                x = x / F.lit(s)
        cols.append(x)
    return flagged.select("symbol", "qidx", "is_train", F.array(*cols).alias("features"))
