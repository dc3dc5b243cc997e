"""Strict, type-preserving access to fields of JSON text.

Values are parsed once into Spark's VARIANT, which keeps each JSON token's own type, so a
long field accepts only a JSON integer, a double field any JSON number and a string field
only JSON text. ``from_json`` cannot make that distinction: it turns numbers into text for
string fields and the text "NaN" into a double.

Decoding is staged as separate projections (parse, pick members, convert members) so each
parse and member lookup is computed once per row and the expression trees stay linear in
the number of fields.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; malformed text gives null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(col)


def path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def member(v: Column, name: str) -> Column:
    """The member ``name`` of a VARIANT object, as a VARIANT (null when absent)."""
    return F.variant_get(v, path(name), "variant")


def json_type(v: Column) -> Column:
    """The JSON type name of a VARIANT value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, ..."""
    return F.schema_of_variant(v)


def object_text(text: Column) -> Column:
    """True when JSON text starts with an object (checked on the text, which is cheap)."""
    return text.rlike("^[ \\t\\r\\n]*\\{")


def is_object(v: Column) -> Column:
    return F.startswith(json_type(v), F.lit("OBJECT"))


def is_array(v: Column) -> Column:
    return F.startswith(json_type(v), F.lit("ARRAY"))


def is_number(v: Column) -> Column:
    t = json_type(v)
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | F.startswith(t, F.lit("DECIMAL"))


def strict_value(v: Column, data_type: T.DataType) -> Column:
    """Convert a VARIANT value to ``data_type`` only when its JSON type fits; else null."""
    t = json_type(v)
    if isinstance(data_type, T.LongType):
        return F.when(t == "BIGINT", v.cast("bigint"))
    if isinstance(data_type, T.IntegerType):
        return F.when(t == "BIGINT", F.try_variant_get(v, "$", "int"))
    if isinstance(data_type, T.DoubleType):
        return F.when(t.isin("BIGINT", "DOUBLE", "FLOAT") | F.startswith(t, F.lit("DECIMAL")),
                      v.cast("double"))
    if isinstance(data_type, T.StringType):
        return F.when(t == "STRING", v.cast("string"))
    if isinstance(data_type, T.BooleanType):
        return F.when(t == "BOOLEAN", v.cast("boolean"))
    raise TypeError(f"unsupported field type {data_type}")


def strict_field(v: Column, name: str, data_type: T.DataType) -> Column:
    return strict_value(member(v, name), data_type)


def number_text(v: Column) -> Column:
    """A JSON number as plain decimal text: no exponent, no trailing fractional zeros."""
    dec = F.when(is_number(v), F.try_variant_get(v, "$", "decimal(38,18)"))
    text = dec.cast("string")
    return F.when(F.instr(text, ".") > 0,
                  F.regexp_replace(F.regexp_replace(text, "0+$", ""), "\\.$", "")).otherwise(text)


def _sql_path(name: str) -> str:
    if not name.isidentifier():
        raise ValueError(f"field name {name!r} is not a plain identifier")
    return f"'$.{name}'"


def member_sql(obj: str, names: Sequence[str]) -> str:
    """SQL for the first of ``names`` present in object ``obj`` (a JSON null counts)."""
    gets = [f"variant_get({obj}, {_sql_path(n)}, 'variant')" for n in names]
    sql = gets[-1]
    for g in reversed(gets[:-1]):
        sql = f"CASE WHEN {g} IS NOT NULL THEN {g} ELSE {sql} END"
    return sql


NUMBER_TYPES_SQL = "({t} IN ('BIGINT', 'DOUBLE', 'FLOAT') OR startswith({t}, 'DECIMAL'))"


def strict_sql(m: str, t: str, data_type: T.DataType) -> str:
    """SQL converting member column ``m`` (JSON type name in column ``t``) strictly."""
    if isinstance(data_type, T.LongType):
        return f"CASE WHEN {t} = 'BIGINT' THEN CAST({m} AS BIGINT) END"
    if isinstance(data_type, T.IntegerType):
        return f"CASE WHEN {t} = 'BIGINT' THEN try_variant_get({m}, '$', 'int') END"
    if isinstance(data_type, T.DoubleType):
        return f"CASE WHEN {NUMBER_TYPES_SQL.format(t=t)} THEN CAST({m} AS DOUBLE) END"
    if isinstance(data_type, T.StringType):
        return f"CASE WHEN {t} = 'STRING' THEN CAST({m} AS STRING) END"
    if isinstance(data_type, T.BooleanType):
        return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST({m} AS BOOLEAN) END"
    raise TypeError(f"unsupported field type {data_type}")


OBJECT_TEXT_SQL = "{v} RLIKE '^[ \\\\t\\\\r\\\\n]*[{{]'"


def decode_object_fields(df: DataFrame, value: str, keep: Sequence[str],
                         fields: Sequence[tuple[str, T.DataType, Sequence[str]]],
                         convert: Callable[[str, str, T.DataType], str] = strict_sql,
                         extra: Callable[[list[tuple[str, str, str, T.DataType]]], list[str]] | None = None
                         ) -> DataFrame:
    """Decode JSON object text in column ``value`` into typed columns.

    ``fields`` lists (output name, type, source keys in order of preference). A value that is
    not a JSON object gives nulls. ``convert(member, type_name, data_type)`` returns the SQL
    of one field's conversion; ``extra`` may add SQL columns computed from
    (member, type_name, output, data_type) of every field. Expressions are passed as SQL text
    so building the plan costs one call per column, and each stage is its own projection so
    the parse and every member lookup run once per row. The parsed object comes from a generator
    of one row: conditions on the decoded columns stay above it, instead of parsing the text
    again for each field that they name.
    """
    keep = [f"`{c}`" for c in keep]
    txt = f"`{value}`"
    n = len(fields)
    parsed = df.selectExpr(*keep, f"explode(array(CASE WHEN {OBJECT_TEXT_SQL.format(v=txt)} THEN try_parse_json({txt}) END)) AS _o")
    members = parsed.selectExpr(*keep, *[f"{member_sql('_o', src)} AS _m{i}" for i, (_, _, src) in enumerate(fields)])
    typed = members.selectExpr(*keep, *[f"_m{i}" for i in range(n)],
                               *[f"schema_of_variant(_m{i}) AS _t{i}" for i in range(n)])
    out = [f"{convert(f'_m{i}', f'_t{i}', t)} AS `{name}`" for i, (name, t, _) in enumerate(fields)]
    if not extra:
        return typed.selectExpr(*keep, *out)
    result = typed.selectExpr(*keep, *out, *[f"_m{i}" for i in range(n)], *[f"_t{i}" for i in range(n)])
    more = extra([(f"_m{i}", f"_t{i}", name, t) for i, (name, t, _) in enumerate(fields)])
    return result.selectExpr(*keep, *[f"`{name}`" for name, _, _ in fields], *more)
