"""Tables in the session catalog over files that already exist.

Names resolve case-insensitively, as Spark's catalog does by default, so
``FINANCE.Income_Statements`` finds ``finance.income_statements``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """(Re)register ``name`` as an external table of ``fmt`` files at ``path``.

    Dropping an external table leaves its files in place, so re-registering is safe.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING {fmt}{opts} LOCATION '{path}'")
    return spark.table(name)
