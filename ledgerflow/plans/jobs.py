"""Batch jobs that write: consumer snapshots, the annual CSV report, catalog tables, the
nightly refresh. Output goes to new folders under the session's checkpoint root."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import decode, replies as rp, reports
from ledgerflow.plans import ingestion
from ledgerflow.session import fresh_dir
from ledgerflow.sources import catalog, files, tables, topic_log

log = logging.getLogger(__name__)


def snapshot(messages: DataFrame, kind: str, snapshot_dir: str) -> tuple[DataFrame, int]:
    """Replay the kind's topic, decode every message and overwrite the snapshot folder.

    The row count is taken from the written snapshot (a count over its records, which reads
    no column values) and logged with the column count. Returns the decoded rows in schema
    order, and how many were written.
    """
    rows = decode.decode_statements(messages, kind, keep=())
    files.write_snapshot(rows, snapshot_dir)
    written = files.read_snapshot(messages.sparkSession, snapshot_dir, schemas.SCHEMAS[kind]).count()
    log.info("%s snapshot %s: %d rows, %d columns", kind, snapshot_dir, written, len(rows.columns))
    return rows, written


def consume(messages: DataFrame, kind: str, snapshot_dir: str) -> DataFrame:
    """The decoded rows of the kind's topic, after their snapshot is written."""
    return snapshot(messages, kind, snapshot_dir)[0]


def income_consumer_job(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Decode the whole fin.income topic into the income schema and snapshot it as CSV."""
    return consume(tables.messages(spark, data_dir), schemas.INCOME,
                   snapshot_dir or fresh_dir(spark, "income-snapshot"))


def cash_flow_consumer_job(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Decode the whole fin.cashflow topic into the cash-flow schema and snapshot it as CSV."""
    return consume(tables.messages(spark, data_dir), schemas.CASH_FLOW,
                   snapshot_dir or fresh_dir(spark, "cash-flow-snapshot"))


def balance_sheet_consumer_job(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Decode the whole fin.balance topic into the balance-sheet schema and snapshot it."""
    return consume(tables.messages(spark, data_dir), schemas.BALANCE,
                   snapshot_dir or fresh_dir(spark, "balance-snapshot"))


def csv_snapshot(spark: SparkSession, data_dir: str, single_part: bool = False) -> DataFrame:
    """Write decoded income rows as a CSV snapshot and return the folder read back."""
    path = fresh_dir(spark, "income-snapshot")
    rows = decode.decode_income(tables.messages(spark, data_dir), keep=())
    files.write_snapshot(rows, path, single_part)
    return files.read_snapshot(spark, path, schemas.INCOME_SCHEMA)


def csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the annual market report as one CSV file and return its lines."""
    from ledgerflow.plans.reporting import annual_market_summary
    path = fresh_dir(spark, "annual-report")
    files.write_report(annual_market_summary(spark, data_dir), path, reports.report_order())
    return files.report_lines(spark, path)


def catalog_scan(spark: SparkSession, data_dir: str, name: str = "finance.income_statements",
                 lookup: str = "FINANCE.Income_Statements") -> DataFrame:
    """Register decoded income rows as a catalog table and read it back by a differently
    cased qualified name."""
    path = fresh_dir(spark, "income-table")
    decode.decode_income(tables.messages(spark, data_dir), keep=()).write.mode("overwrite").parquet(path)
    catalog.register_table(spark, name, path, schemas.INCOME_SCHEMA)
    return spark.table(lookup)


EXTERNAL_NAMES = {schemas.INCOME: "income_statements", schemas.BALANCE: "balance_sheets",
                  schemas.CASH_FLOW: "cash_flows"}


def external_tables(spark: SparkSession, data_dir: str, database: str = "finance") -> DataFrame:
    """Snapshot the three statement kinds as multi-part CSV and register tables over them.

    Parts follow the data's own partitioning (at least two, so every reader must skip a header
    in each part); counting through the tables shows that no header line is read as a row.
    """
    msgs = tables.messages(spark, data_dir)
    counts = []
    for kind, name in EXTERNAL_NAMES.items():
        path = fresh_dir(spark, f"{name}-csv")
        rows = decode.decode_statements(msgs, kind, keep=())
        if rows.rdd.getNumPartitions() < 2:
            rows = rows.repartition(2)
        files.write_snapshot(rows, path)
        t = catalog.register_table(spark, f"{database}.{name}", path, schemas.SCHEMAS[kind], fmt="csv",
                                   options=files.READ_OPTIONS)
        counts.append(t.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(t.columns)).alias("n_columns")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def annual_market_report_job(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Annual summary from all income messages, each symbol's profile looked up once,
    coverage reported, and the enriched report written as one CSV file."""
    income = decode.decode_income(tables.messages(spark, data_dir), keep=())
    annual = reports.annual_summary(income).cache()
    profiles = reports.profile_outcomes(tables.profile_replies(spark, data_dir))
    wanted = reports.distinct_symbols(annual)
    looked_up = profiles.join(wanted, "symbol", "left_semi").cache()
    coverage = reports.enrichment_coverage(looked_up)
    coverage.write.mode("overwrite").parquet(fresh_dir(spark, "lookup-coverage"))
    report = reports.annual_market_summary(annual, looked_up).orderBy(*reports.report_order())
    files.write_report(report, report_dir or fresh_dir(spark, "annual-report"), reports.report_order())
    return report


def nightly_refresh_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """All three producers, then all three consumers over the grown topic log.

    The existing log is not copied: the new messages are a further segment of it, and the
    consumers read both. Consumers start only after every producer's append is committed.
    """
    root = work_dir or fresh_dir(spark, "nightly")
    existing_path = f"{data_dir.rstrip('/')}/market_messages.parquet"
    existing = topic_log.read_log(spark, [existing_path])
    validated, msgs = ingestion.produce(spark, tables.statement_replies(spark, data_dir),
                                        tables.companies(spark, data_dir))
    validated = validated.cache()
    rp.audit_rows(validated).write.mode("append").parquet(f"{root}/unloaded-log")
    segment = topic_log.append(msgs, f"{root}/topic-log", existing=existing)
    log = topic_log.read_log(spark, [existing_path, segment])
    decoded = {topic: snapshot(log, kind, f"{root}/snapshot-{kind}")[1] for kind, topic in schemas.TOPICS.items()}
    published = spark.read.parquet(segment).groupBy("topic").agg(F.count(F.lit(1)).alias("messages_published"))
    per_kind = validated.groupBy("kind").agg(
        F.sum(F.col("accepted").cast("int")).cast("bigint").alias("replies_accepted"),
        F.sum((~F.col("accepted")).cast("int")).cast("bigint").alias("replies_rejected"))
    kinds = spark.createDataFrame([(k, t, decoded[t]) for k, t in schemas.TOPIC_BY_SERVICE_KIND.items()],
                                  "kind string, topic string, rows_decoded bigint")
    return (F.broadcast(kinds).join(per_kind, "kind", "left").join(published, "topic", "left")
            .select("kind", F.coalesce("replies_accepted", F.lit(0)).cast("bigint").alias("replies_accepted"),
                    F.coalesce("replies_rejected", F.lit(0)).cast("bigint").alias("replies_rejected"),
                    F.coalesce("messages_published", F.lit(0)).cast("bigint").alias("messages_published"),
                    "rows_decoded"))
