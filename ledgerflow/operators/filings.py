"""Income filings prepared for forecasting: latest version, margins, dates, lags.

Every per-symbol step is either a hash aggregate (latest row, latest filing) or a window
partitioned by symbol. A symbol's filings are bounded by its number of reported quarters,
so these windows stay small however large the message log grows; the heavy reduction
(removing republished copies) is a partially-aggregated ``max_by`` before any window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import amounts
from ledgerflow.functions.dates import iso_date

FILING_KEY = ["symbol", "fiscalYear", "period"]
SERIES_ORDER = ["date", "fiscalYear", "period"]
MODEL_VALUES = ["revenue", "netIncome", "epsDiluted", "gross_margin", "operating_margin"]


def latest_rows(rows: DataFrame, keys: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """Per key, the row that is greatest by ``order`` (a null order field ranks lowest).

    ``max_by`` runs as a partial aggregate, so duplicates collapse on the map side before
    the shuffle on the key.
    """
    best = (rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*order)).alias("_r")))
    return best.select(*keys, *[F.col("_r." + c).alias(c) for c in columns if c not in keys])


def latest_income_filings(income: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Newest filing per (symbol, fiscalYear, period): greatest acceptedDate text, then later
    published_at, then greater kpartition and koffset. Rows missing a key part are dropped. With
    ``columns``, only those are decoded and shuffled besides the key."""
    keyed = income.where(F.col("symbol").isNotNull() & F.col("fiscalYear").isNotNull()
                         & F.col("period").isNotNull())
    cols = columns or income.columns
    order = [F.col("acceptedDate"), F.col("published_at"), F.col("kpartition"), F.col("koffset")]
    return latest_rows(keyed, FILING_KEY, order, cols)


MODEL_INPUTS = ["date", "revenue", "netIncome", "eps", "grossProfit", "operatingIncome"]


def model_inputs(filings: DataFrame, eps_column: str = "eps", more: tuple[str, ...] = ()) -> DataFrame:
    """Forecast inputs and ``more``; basic EPS is reported under the name epsDiluted by default."""
    return filings.select(*FILING_KEY, "date", "revenue", "netIncome",
                          F.col(eps_column).alias("epsDiluted"), "grossProfit", "operatingIncome", *more)


def margins(inputs: DataFrame) -> DataFrame:
    return inputs.select(*FILING_KEY,
                         amounts.ratio("grossProfit", "revenue").alias("gross_margin"),
                         amounts.ratio("operatingIncome", "revenue").alias("operating_margin"))


def coerce_date(inputs: DataFrame) -> DataFrame:
    return inputs.select(*FILING_KEY, F.col("date").alias("date_text"),
                         iso_date(F.col("date")).alias("date_value"))


def scale_billions(inputs: DataFrame) -> DataFrame:
    return inputs.select(*FILING_KEY, amounts.billions("revenue").alias("revenue_billions"),
                         amounts.billions("netIncome").alias("net_income_billions"))


def format_amounts(inputs: DataFrame) -> DataFrame:
    return inputs.select(*FILING_KEY, amounts.money_text("revenue").alias("revenue_text"),
                         amounts.money_text("netIncome").alias("net_income_text"),
                         amounts.eps_text("epsDiluted").alias("eps_text"))


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))


def drop_incomplete(inputs: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a valid date and non-null, non-NaN revenue, net income, EPS and margins, with ``more``."""
    typed = inputs.select(
        *FILING_KEY, iso_date(F.col("date")).alias("date"), "revenue", "netIncome", "epsDiluted",
        amounts.ratio("grossProfit", "revenue").alias("gross_margin"),
        amounts.ratio("operatingIncome", "revenue").alias("operating_margin"), *more)
    keep = F.col("date").isNotNull()
    for c in MODEL_VALUES:
        keep = keep & _present(c)
    return typed.where(keep)


def _series_window():
    return Window.partitionBy("symbol").orderBy(*SERIES_ORDER)


def lag_features(clean: DataFrame) -> DataFrame:
    """The previous clean row's five model values as *_lag1; each symbol's first row dropped."""
    w = _series_window()
    lagged = clean.select(*FILING_KEY, "date", "revenue", "netIncome", "epsDiluted",
                          *[F.lag(c).over(w).alias(c + "_lag1") for c in MODEL_VALUES],
                          F.row_number().over(w).alias("_pos"))
    return lagged.where(F.col("_pos") > 1).drop("_pos")


def latest_features(clean: DataFrame) -> DataFrame:
    """Each symbol's last clean row, its current values under the lag names for scoring."""
    last = latest_rows(clean, ["symbol"], [F.col(c) for c in SERIES_ORDER],
                       ["symbol", "fiscalYear", "period"] + MODEL_VALUES)
    return last.select("symbol", "fiscalYear", "period",
                       *[F.col(c).alias(c + "_lag1") for c in MODEL_VALUES])


def chronological_series(clean: DataFrame, n: int | None = None) -> DataFrame:
    """0-based position of each clean row in its symbol's date order; optionally the first n."""
    out = clean.select(*FILING_KEY, "date",
                       (F.row_number().over(_series_window()) - 1).cast("int").alias("position"),
                       "revenue")
    if n is not None:
        out = out.where(F.col("position") < n)
    return out.select("symbol", "fiscalYear", "period", "date", "position", "revenue")
