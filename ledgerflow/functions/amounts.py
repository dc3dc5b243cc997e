"""Money arithmetic and presentation as column expressions (JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def exact_sum(x: Column | str) -> Column:
    """Sum of whole-currency amounts without overflow; null when every value is null."""
    return F.sum(_c(x).cast("decimal(38,0)"))


def billions(x: Column | str) -> Column:
    """An integer amount in billions, rounded half away from zero to two places.

    Rounding happens on the exact integer (to the nearest ten million) before the division,
    so 2,675,000,000 gives 2.68 and -2,675,000,000 gives -2.68 with no binary-fraction error.
    """
    whole = F.round(_c(x).cast("decimal(38,0)"), -7)
    return whole.cast("double") / F.lit(1e9)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; null when either is null or den is 0. Never infinite or NaN."""
    n = _c(num).cast("double")
    d = _c(den).cast("double")
    return F.when(d != 0, F.try_divide(n, d))


def growth(x: Column, prior: Column) -> Column:
    """(x - prior) / |prior|; null when either is null or prior is 0."""
    return F.when(prior != 0, F.try_divide(x.cast("double") - prior.cast("double"), F.abs(prior.cast("double"))))


def _two_decimals(x: Column) -> Column:
    # The pattern form rounds half-even on the exact stored binary value, like Python's
    # '%.2f' (2.675 is stored just below 2.675 and gives 2.67), and has no grouping.
    return F.call_function("format_number", x, F.lit("0.00"))


def money_text(x: Column | str) -> Column:
    """$1.23B from 1e9, $1.23M from 1e6, else $1,234; the unit is chosen before rounding."""
    v = _c(x).cast("double")
    a = F.abs(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(a >= 1e9, F.concat(F.lit("$"), _two_decimals(v / 1e9), F.lit("B")))
            .when(a >= 1e6, F.concat(F.lit("$"), _two_decimals(v / 1e6), F.lit("M")))
            .otherwise(F.concat(F.lit("$"), F.format_number(v, 0))))


def eps_text(x: Column | str) -> Column:
    """EPS with two plain decimals, rounded from the stored double (2.675 gives 2.67)."""
    v = _c(x).cast("double")
    return F.when(v.isNotNull(), _two_decimals(v))
