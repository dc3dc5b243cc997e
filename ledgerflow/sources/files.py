"""CSV snapshots and reports.

Snapshots are written in parallel (one part per task, each with its header); a single part
is opt-in because it funnels the whole write through one task. Reports are small (a row per
company and year) and are written as one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Texts keep their padding, quotes and line breaks, and empty ones stay apart from nulls: a null
#: is an empty field, so no text may stand for it when a snapshot is read.
TEXT_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
READ_OPTIONS = {**TEXT_OPTIONS, "multiLine": "true", "nullValue": "\u0001"}
ROWS_PER_FILE = 500_000  # files with line breaks in their texts can't be split


def write_snapshot(rows: DataFrame, path: str, single_part: bool = False) -> str:
    """Replace ``path`` with ``rows`` as CSV with a header in every part.

    Null is written as nothing and the empty string as two double quotes.
    """
    out = rows.coalesce(1) if single_part else rows
    (out.write.mode("overwrite").options(**TEXT_OPTIONS).option("nullValue", "").option("emptyValue", '""')
     .option("maxRecordsPerFile", 0 if single_part else ROWS_PER_FILE).csv(path))
    return path


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot folder back with its fixed schema; header lines are skipped."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def write_report(report: DataFrame, path: str, order: list | None = None) -> str:
    """Replace ``path`` with one CSV file and header; null is written as ``null`` and the
    empty string as nothing. Rows are sorted last so the saved order is the requested one."""
    out = report.orderBy(*order) if order else report
    (out.coalesce(1).write.mode("overwrite").options(**TEXT_OPTIONS).option("nullValue", "null")
     .option("emptyValue", "").csv(path))
    return path


def report_lines(spark: SparkSession, path: str) -> DataFrame:
    """The report file's lines as text, header excluded, in file order."""
    from pyspark.sql import functions as F
    lines = spark.read.text(path).withColumn("_i", F.monotonically_increasing_id())
    header = lines.orderBy("_i").limit(1).select(F.col("value").alias("_h"))
    return (lines.join(header, lines["value"] == header["_h"], "left_anti")
            .orderBy("_i").select(F.col("value").alias("line_text")))
