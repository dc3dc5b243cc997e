"""Decode topic messages into the fixed statement schemas.

One code path serves all three statement kinds and both batch and streaming inputs: the
value is parsed once into a VARIANT and each schema field is read by exact name with strict
JSON typing. Unknown keys are ignored, missing keys give null and a value that is not a JSON
object gives a row of nulls, so a bad message never fails the job or shifts columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions import json_fields as jf


def source_keys(kind: str, name: str) -> tuple[str, ...]:
    """JSON keys that feed a schema field; cash flow accepts both filing-date spellings."""
    if kind == schemas.CASH_FLOW and name == "fillingDate":
        return ("fillingDate", "filingDate")
    return (name,)


def statement_fields(kind: str):
    return [(f.name, f.dataType, source_keys(kind, f.name)) for f in schemas.SCHEMAS[kind].fields]


def topic_rows(messages: DataFrame, topic: str) -> DataFrame:
    """All messages of one topic, matched exactly; duplicates and malformed values kept."""
    return messages.filter(F.col("topic") == F.lit(topic))


def decode_values(rows: DataFrame, kind: str, keep: tuple[str, ...] = ("kpartition", "koffset"),
                  value: str = "value") -> DataFrame:
    """``keep`` columns, then the kind's schema columns decoded from the JSON in ``value``."""
    return jf.decode_object_fields(rows, value, keep, statement_fields(kind))


def decode_statements(messages: DataFrame, kind: str, keep: tuple[str, ...] = ("kpartition", "koffset"),
                      topic: str | None = None) -> DataFrame:
    """One row per message of the kind's topic: ``keep`` columns, then the schema columns."""
    return decode_values(topic_rows(messages, topic or schemas.TOPICS[kind]), kind, keep)


def decode_income(messages: DataFrame, **kw) -> DataFrame:
    return decode_statements(messages, schemas.INCOME, **kw)


#: A JSON string, or a JSON number inside np.float64(...).
WRAPPED_NUMBER = (r'(?s)("[^"\\]*+(?:\\.[^"\\]*+)*+")'
                  r'|np\.float64\((-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\)')


def repaired_log(messages: DataFrame) -> DataFrame:
    """The log with income numbers freed of the wrapper np.float64(...), which is not JSON.

    Wrappers inside JSON strings are text and stay, as do all other topics.
    """
    value = F.regexp_replace("value", WRAPPED_NUMBER, "$1$2")
    return messages.withColumn("value", F.when(F.col("topic") == schemas.TOPICS[schemas.INCOME], value).otherwise(F.col("value")))


def repaired_income(messages: DataFrame) -> DataFrame:
    """Income rows of the repaired log, with the number of repaired values in each message."""
    found = F.regexp_extract_all("value", F.lit(WRAPPED_NUMBER), F.lit(2))
    rows = repaired_log(messages.withColumn("n_repaired", F.size(F.filter(found, lambda x: x != ""))))
    parsed = F.col("value").rlike("^[ \\t\\r\\n]*\\{") & F.try_parse_json("value").isNotNull()
    rows = rows.withColumn("n_repaired", F.when(parsed, F.col("n_repaired")).otherwise(0))
    decoded = decode_income(rows, keep=("kpartition", "koffset", "n_repaired"))
    return decoded.select(*[c for c in decoded.columns if c != "n_repaired"], "n_repaired")


def decode_balance_sheet(messages: DataFrame, **kw) -> DataFrame:
    return decode_statements(messages, schemas.BALANCE, **kw)


def decode_cash_flow(messages: DataFrame, **kw) -> DataFrame:
    return decode_statements(messages, schemas.CASH_FLOW, **kw)


def encode_rows(rows: DataFrame, kind: str, keep: tuple[str, ...] = ("kpartition", "koffset")) -> DataFrame:
    """Serialize each row as a JSON object keyed by its symbol; null fields are omitted."""
    names = schemas.field_names(kind)
    return rows.select(*[F.col(c) for c in keep], F.col("symbol").alias("key"),
                       F.to_json(F.struct(*[F.col(n) for n in names]),
                                 {"ignoreNullFields": "true"}).alias("value"))
