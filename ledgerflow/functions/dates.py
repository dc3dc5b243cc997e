"""Date and quarter parsing for statement fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts, tried in this order.
DATE_FORMATS = [("^\\d{4}-\\d{2}-\\d{2}$", "yyyy-MM-dd"),
                ("^\\d{2}/\\d{2}/\\d{4}$", "MM/dd/yyyy"),
                ("^\\d{8}$", "yyyyMMdd")]


def iso_date(text: Column) -> Column:
    """YYYY-MM-DD after trimming; any other form or an impossible date gives null."""
    t = F.trim(text)
    return F.when(t.rlike(DATE_FORMATS[0][0]), F.try_to_date(t, DATE_FORMATS[0][1]))


def flexible_date(text: Column) -> Column:
    """The first layout that both matches and parses; null if none does."""
    t = F.trim(text)
    return F.coalesce(*[F.when(t.rlike(rx), F.try_to_date(t, fmt)) for rx, fmt in DATE_FORMATS])


def accepted_timestamp(text: Column) -> Column:
    """YYYY-MM-DD HH:MM:SS read as UTC; null otherwise."""
    t = F.trim(text)
    return F.when(t.rlike("^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$"),
                  F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))


def quarter_number(period: Column) -> Column:
    """1-4 from 'Qn' or 'nQ' in any letter case; null otherwise (FY included)."""
    p = F.upper(F.trim(period))
    digit = F.coalesce(F.regexp_extract(p, "^Q([1-4])$", 1), F.lit(""))
    digit2 = F.regexp_extract(p, "^([1-4])Q$", 1)
    d = F.when(digit != "", digit).when(digit2 != "", digit2)
    return d.cast("int")


def int_year(text: Column) -> Column:
    """Fiscal year text, trimmed, as int; null when it is not an integer."""
    t = F.trim(text)
    return F.when(t.rlike("^[+-]?[0-9]+$"), t.try_cast("int"))


def quarter_index(year: Column, quarter: Column) -> Column:
    """4 * year + quarter - 1, so consecutive quarters differ by one; null on overflow."""
    return F.try_add(F.try_multiply(year, F.lit(4)), quarter - 1)
