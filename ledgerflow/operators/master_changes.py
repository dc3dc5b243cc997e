"""What each night's messages change in the quarterly master table.

The master table is a greatest element per symbol, quarter and statement kind: the filing that
comes last in version order. Greatest elements merge, so the table of one night follows from
the table of the night before and the new messages alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import warehouse

KINDS = (schemas.INCOME, schemas.BALANCE, schemas.CASH_FLOW)
FLAGS = {schemas.INCOME: "has_income", schemas.BALANCE: "has_balance", schemas.CASH_FLOW: "has_cash"}


def amounts() -> dict[str, tuple[str, str]]:
    """(kind, field) of every amount by its name in the master table."""
    shared = lambda kind, name: kind == schemas.CASH_FLOW and name in schemas.CASH_FLOW_SHARED
    return {("cf_" if shared(kind, f.name) else "") + f.name: (kind, f.name) for kind in KINDS for f in schemas.numeric_fields(kind)}


def newest_by_night(messages: DataFrame) -> DataFrame:
    """symbol, qidx, night and, for each kind, the newest filing published in that night.

    A night runs from noon to noon, UTC, and is named for the day on which it starts. Messages
    without a symbol or quarter are left out. Republished copies collapse before the shuffle.
    """
    stacked = None
    for kind in KINDS:
        rows = warehouse.normalized(warehouse.cleaned_statements(messages, kind), kind).where("symbol_t IS NOT NULL AND qidx IS NOT NULL")
        filing = F.struct(*warehouse.VERSION_ORDER, *[f.name for f in schemas.numeric_fields(kind)])
        rows = rows.select(F.col("symbol_t").alias("symbol"), "qidx", F.to_date(F.expr("published_at - INTERVAL 12 HOURS")).alias("night"), filing.alias(kind))
        stacked = rows if stacked is None else stacked.unionByName(rows, allowMissingColumns=True)
    return stacked.groupBy("symbol", "qidx", "night").agg(*[F.max(kind).alias(kind) for kind in KINDS])


def merged(states: DataFrame, *keys: str) -> DataFrame:
    """The filings in force after all nights of ``states``."""
    return states.groupBy("symbol", "qidx", *keys).agg(*[F.max(kind).alias(kind) for kind in KINDS])


def changes(states: DataFrame) -> DataFrame:
    """One row per night and quarter whose flags or amounts differ from those before that night.

    ``states`` holds the rows of ``newest_by_night`` and, with a null night, what was in force
    before them. A null differs from a value but not from another null.
    """
    nights = Window.partitionBy("symbol", "qidx").orderBy(F.asc_nulls_first("night"))
    upto = lambda last: nights.rowsBetween(Window.unboundedPreceding, last)
    seen = states.select("symbol", "qidx", "night", *[F.max(kind).over(upto(0)).alias(kind) for kind in KINDS],
                         *[F.max(kind).over(upto(-1)).alias("old_" + kind) for kind in KINDS])
    differs = lambda kind, name: ~F.col(f"{kind}.{name}").eqNullSafe(F.col(f"old_{kind}.{name}"))
    fields = F.array_compact(F.array(*[F.when(differs(*place), F.lit(name)) for name, place in sorted(amounts().items())]))
    is_new, appeared = F.lit(True), F.lit(False)
    for kind in KINDS:
        before = F.col("old_" + kind)
        is_new, appeared = is_new & before.isNull(), appeared | (before.isNull() & F.col(kind).isNotNull())
    found = seen.where("night IS NOT NULL").select(
        "night", "symbol", "qidx", F.when(is_new, "added").otherwise("changed").alias("change"), fields.alias("changed_fields"),
        *[F.col(kind).isNotNull().alias(flag) for kind, flag in FLAGS.items()], appeared.alias("appeared"))
    return found.where(F.col("appeared") | (F.size("changed_fields") > 0)).drop("appeared")


def master_rows(state: DataFrame) -> DataFrame:
    """The master table, with every amount of the three statements, from the filings in force."""
    value = lambda kind, name: F.col(f"{kind}.{name}")
    return state.select("symbol", "qidx", F.floor(F.col("qidx") / 4).cast("int").alias("fiscal_year"), (F.col("qidx") % 4 + 1).cast("int").alias("quarter"),
                        *[F.col(kind).isNotNull().alias(flag) for kind, flag in FLAGS.items()],
                        *[value(*place).alias(name) for name, place in amounts().items()])
