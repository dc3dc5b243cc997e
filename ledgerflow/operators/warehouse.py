"""The quarterly warehouse: typed statements, latest filings, one master row per quarter.

Every statement kind goes through the same steps: numeric cleanup of text amounts, date and
period normalization to a quarter index (``qidx = 4 * fiscal_year + quarter - 1``), then the
latest filing per (symbol, qidx). The three kinds are full-outer-joined on (symbol, qidx);
each side comes out of an aggregate already hash-partitioned on that key, so the joins add
no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.functions import dates
from ledgerflow.functions import json_fields as jf
from ledgerflow.operators import decode
from ledgerflow.operators.decode import topic_rows

DECIMAL_TEXT = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
KIND_OF_TOPIC = {v: k for k, v in schemas.TOPICS.items()}


def clean_number_sql(m: str, t: str, data_type: T.DataType) -> str:
    """SQL that reads member ``m`` (JSON type name in ``t``) as ``data_type`` from a JSON
    number or from text. Text is trimmed and stripped of thousands separators and must then
    be a plain decimal; a long also fails on a non-zero fraction."""
    text = f"regexp_replace(trim(CAST({m} AS STRING)), ',', '')"
    from_text = (f"CASE WHEN {t} = 'STRING' AND {text} RLIKE '{DECIMAL_TEXT}' "
                 f"THEN try_cast({text} AS {{}}) END")
    number = jf.NUMBER_TYPES_SQL.format(t=t)
    if isinstance(data_type, T.LongType):
        dec = f"coalesce(CASE WHEN {number} THEN try_variant_get({m}, '$', 'decimal(38,18)') END, {from_text.format('DECIMAL(38,18)')})"
        # Decimals round after 18 places, so the fraction is judged by its digits.
        return f"CASE WHEN {dec} = floor({dec}) AND NOT {text} RLIKE '[.][0-9]*[1-9][0-9]*$' THEN try_cast({dec} AS BIGINT) END"
    return f"coalesce(CASE WHEN {number} THEN CAST({m} AS DOUBLE) END, {from_text.format('DOUBLE')})"


def cleaned_statements(messages: DataFrame, kind: str, topic: str | None = None,
                       keep: tuple[str, ...] = ("topic", "kpartition", "koffset", "published_at")) -> DataFrame:
    """One row per message: ``keep`` columns, text fields read strictly, every numeric field
    cleaned, and ``n_failed`` counting the values that were given but could not be read."""
    rows = topic_rows(messages, topic or schemas.TOPICS[kind])
    fields = decode.statement_fields(kind)

    def convert(m, t, data_type):
        if isinstance(data_type, T.StringType):
            return jf.strict_sql(m, t, data_type)
        return clean_number_sql(m, t, data_type)

    def failures(cols):
        flags = [f"CASE WHEN {m} IS NOT NULL AND {t} <> 'VOID' AND `{out}` IS NULL THEN 1 ELSE 0 END"
                 for m, t, out, dt in cols if not isinstance(dt, T.StringType)]
        return ["(" + " + ".join(flags) + ") AS n_failed"]

    return jf.decode_object_fields(rows, "value", keep, fields, convert=convert, extra=failures)


def normalized(rows: DataFrame, kind: str) -> DataFrame:
    """Adds typed dates, the standard quarter and the quarter index to cleaned rows."""
    filing = "fillingDate" if kind == schemas.CASH_FLOW else "filingDate"
    fy = dates.int_year(F.col("fiscalYear"))
    q = dates.quarter_number(F.col("period"))
    return rows.select(
        "*",
        F.trim(F.col("symbol")).alias("symbol_t"),
        fy.alias("fiscal_year"), q.alias("quarter"),
        dates.quarter_index(fy, q).alias("qidx"),
        dates.flexible_date(F.col("date")).alias("date_value"),
        dates.flexible_date(F.col(filing)).alias("filing_date"),
        dates.accepted_timestamp(F.col("acceptedDate")).alias("accepted_at"),
    )


def date_normalization(messages: DataFrame) -> DataFrame:
    """Typed dates, standard quarter and quarter index for every statement message, from one scan of the log."""
    filing = {"filing": decode.source_keys(schemas.INCOME, "filingDate"), "cash_filing": decode.source_keys(schemas.CASH_FLOW, "fillingDate")}
    keys = {n: (n,) for n in ("symbol", "fiscalYear", "period", "date", "acceptedDate")} | filing
    allrows = jf.decode_object_fields(messages.where(F.col("topic").isin(*schemas.TOPICS.values())), "value",
                                      ("topic", "kpartition", "koffset", "published_at"), [(n, T.StringType(), k) for n, k in keys.items()])
    is_cash = F.col("topic") == schemas.TOPICS[schemas.CASH_FLOW]
    fy = dates.int_year(F.col("fiscalYear"))
    q = dates.quarter_number(F.col("period"))
    return allrows.select(
        "topic", "kpartition", "koffset", "published_at",
        F.trim(F.col("symbol")).alias("symbol"), fy.alias("fiscal_year"), q.alias("quarter"),
        dates.quarter_index(fy, q).alias("qidx"),
        dates.flexible_date(F.col("date")).alias("date"),
        dates.flexible_date(F.when(is_cash, F.col("cash_filing")).otherwise(F.col("filing"))).alias("filing_date"),
        dates.accepted_timestamp(F.col("acceptedDate")).alias("accepted_at"))


VERSION_ORDER = ["accepted_at", "published_at", "kpartition", "koffset"]


def latest_filings(normalized_rows: DataFrame, group: tuple[str, ...] = ("topic", "symbol", "qidx"),
                   columns: list[str] | None = None) -> DataFrame:
    """The newest version per (topic, symbol, qidx) and how many versions the group had.

    Newest means greatest accepted_at (null lowest), then later published_at, then greater
    kpartition and koffset. ``max_by`` is a partial aggregate: republished copies collapse on
    the map side before the shuffle.
    """
    keys = list(group)
    cols = columns or [c for c in normalized_rows.columns if c not in keys]
    keyed = normalized_rows.where(F.col("symbol").isNotNull() & F.col("qidx").isNotNull())
    best = keyed.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in VERSION_ORDER])).alias("_r"),
        F.count(F.lit(1)).cast("int").alias("n_versions"))
    return best.select(*keys, *[F.col("_r." + c).alias(c) for c in cols], "n_versions")


INCOME_KEEP = ["revenue", "operatingIncome", "netIncome", "eps", "grossProfit"]
BALANCE_KEEP = ["totalDebt", "totalStockholdersEquity", "totalAssets"]
CASH_KEEP = ["operatingCashFlow", "capitalExpenditure", "freeCashFlow", "netIncome"]


def _kind_rows(messages: DataFrame, kind: str, amounts: list[str], prefix: str) -> DataFrame:
    rows = normalized(cleaned_statements(messages, kind), kind)
    return rows.where(F.col("symbol_t").isNotNull() & F.col("qidx").isNotNull()).select(
        F.col("symbol_t").alias("symbol"), "qidx", "topic", *VERSION_ORDER,
        *[F.col(a).alias(prefix + a) for a in amounts])


def master_table(messages: DataFrame, more: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per (symbol, qidx) found in any statement kind, with presence flags.

    ``more`` names further amounts to carry, by statement kind.

    The three kinds are stacked and reduced by a single aggregate keyed on (symbol, qidx):
    per kind, ``max_by`` picks the newest filing using an ordering that is null for the other
    kinds' rows (and so ignores them). That is one shuffle for the whole table, with
    republished copies combined on the map side first.
    """
    parts = {schemas.INCOME: ("i_", INCOME_KEEP), schemas.BALANCE: ("b_", BALANCE_KEEP),
             schemas.CASH_FLOW: ("c_", CASH_KEEP)}
    more = more or {}
    parts = {kind: (prefix, keep + more.get(kind, [])) for kind, (prefix, keep) in parts.items()}
    stacked = None
    for kind, (prefix, keep) in parts.items():
        rows = _kind_rows(messages, kind, keep, prefix)
        stacked = rows if stacked is None else stacked.unionByName(rows, allowMissingColumns=True)
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    aggs = []
    for kind, (prefix, keep) in parts.items():
        mine = F.col("topic") == F.lit(schemas.TOPICS[kind])
        aggs.append(F.max_by(F.struct(*[F.col(prefix + a) for a in keep]), F.when(mine, order)).alias(prefix))
        aggs.append(F.max(mine).alias("has_" + prefix))
    best = stacked.groupBy("symbol", "qidx").agg(*aggs)
    return best.select(
        "symbol", "qidx",
        F.floor(F.col("qidx") / 4).cast("int").alias("fiscal_year"),
        (F.col("qidx") % 4 + 1).cast("int").alias("quarter"),
        F.coalesce(F.col("has_i_"), F.lit(False)).alias("has_income"),
        F.coalesce(F.col("has_b_"), F.lit(False)).alias("has_balance"),
        F.coalesce(F.col("has_c_"), F.lit(False)).alias("has_cash"),
        *[F.col("i_." + "i_" + a).alias(a) for a in ["revenue", "operatingIncome", "netIncome", "eps"]],
        *[F.col("b_." + "b_" + a).alias(a) for a in ["totalDebt", "totalStockholdersEquity"]],
        *[F.col("c_." + "c_" + a).alias(a) for a in ["operatingCashFlow", "capitalExpenditure", "freeCashFlow"]],
        F.col("c_.c_netIncome").alias("cf_netIncome"),
        F.col("i_.i_grossProfit").alias("grossProfit"),
        F.col("b_.b_totalAssets").alias("totalAssets"),
        *[F.col(f"{parts[kind][0]}.{parts[kind][0]}{a}").alias(a) for kind, names in more.items() for a in names])


MASTER_COLUMNS = ["symbol", "qidx", "fiscal_year", "quarter", "has_income", "has_balance", "has_cash",
                  "revenue", "operatingIncome", "netIncome", "eps", "totalDebt",
                  "totalStockholdersEquity", "operatingCashFlow", "capitalExpenditure",
                  "freeCashFlow", "cf_netIncome"]


GAP_STEP = 1 << 16  # quarters of a gap that one row is spread to at a time


def fill_missing_quarters(master: DataFrame, carry: tuple[str, ...] = ("revenue",)) -> DataFrame:
    """Every quarter between each symbol's first and last, flagged when inserted.

    Inserted rows keep null amounts; ``<c>_carried`` holds the latest non-null value at or
    before the quarter, never a later one. Both are read off the row before each gap, so windows
    see existing rows alone, and a gap is spread over rows in bounded steps: one absurd year
    makes many rows, but never a large one.
    """
    by_quarter = Window.partitionBy("symbol").orderBy("qidx")
    upto = by_quarter.rowsBetween(Window.unboundedPreceding, 0)
    known = master.select("symbol", F.col("qidx").cast("long").alias("at"), *carry,
                          F.coalesce(F.lead("qidx").over(by_quarter) - 1, "qidx").cast("long").alias("last"),
                          *[F.last(c, ignorenulls=True).over(upto).alias(c + "_carried") for c in carry])
    steps = known.withColumn("step", F.explode(F.sequence("at", "last", F.lit(GAP_STEP))))
    dense = steps.withColumn("quarter_at", F.explode(F.sequence("step", F.least("last", F.col("step") + GAP_STEP - 1))))
    qidx, missing = F.col("quarter_at"), F.col("quarter_at") != F.col("at")
    return dense.select(
        "symbol", qidx.cast("int").alias("qidx"),
        F.floor(qidx / 4).cast("int").alias("fiscal_year"),
        (qidx % 4 + 1).cast("int").alias("quarter"),
        missing.alias("is_missing"),
        *[F.when(~missing, F.col(c)).alias(c) for c in carry],
        *[c + "_carried" for c in carry])
