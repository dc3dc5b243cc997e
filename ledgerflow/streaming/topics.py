"""The topic log read as a stream: typed routing of every message and a raw dated archive.

Both jobs checkpoint their progress, so a restart reads only messages that were not yet
processed. Routing writes each micro-batch into its own ``batch=<id>`` folders with
overwrite, so a re-run batch replaces its own output instead of adding to it. No watermark
is used: restatements can arrive years late and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.session import use_utc
from ledgerflow.functions import json_fields as jf
from ledgerflow.operators import decode

FAMILY = {schemas.QUOTE_TOPIC: "price", schemas.COMPANY_TOPIC: "company",
          **{t: "statement" for t in schemas.TOPICS.values()}}

QUOTE_FIELDS = [("symbol", T.StringType(), ("symbol",)), ("price", T.DoubleType(), ("price",)),
                ("volume", T.LongType(), ("volume",)), ("epoch", T.DoubleType(), ("timestamp",))]
COMPANY_FIELDS = [(c, T.StringType(), (c,)) for c in schemas.COMPANY_COLUMNS]


def message_stream(spark: SparkSession, source: str, glob: str = "market_messages.parquet",
                   max_files: int | None = None) -> DataFrame:
    """The message table under ``source`` as a stream, whether it is one file or a folder of parts."""
    use_utc(spark)
    reader = spark.readStream.schema(schemas.MESSAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{source.rstrip('/')}/{glob}*")


def routing(messages: DataFrame) -> DataFrame:
    """Family and parse outcome of every routed message; other topics are left out."""
    family = F.lit(None).cast("string")
    for topic, fam in FAMILY.items():
        family = F.when(F.col("topic") == topic, fam).otherwise(family)
    parsed = F.col("value").rlike("^[ \\t\\r\\n]*\\{") & F.try_parse_json(F.col("value")).isNotNull()
    return (messages.withColumn("family", family).where(F.col("family").isNotNull())
            .select("topic", "kpartition", "koffset", "family", F.coalesce(parsed, F.lit(False)).alias("parsed")))


def quotes(messages: DataFrame) -> DataFrame:
    rows = decode.topic_rows(messages, schemas.QUOTE_TOPIC)
    q = jf.decode_object_fields(rows, "value", ("topic", "kpartition", "koffset"), QUOTE_FIELDS)
    return q.select("topic", "kpartition", "koffset", "symbol", "price", "volume",
                    F.timestamp_seconds(F.col("epoch")).alias("quote_time"))


def company_records(messages: DataFrame) -> DataFrame:
    rows = decode.topic_rows(messages, schemas.COMPANY_TOPIC)
    return jf.decode_object_fields(rows, "value", ("topic", "kpartition", "koffset"), COMPANY_FIELDS)


def route_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write one micro-batch into the typed tables; idempotent per batch id."""
    batch = batch.cache()
    try:
        def put(df: DataFrame, name: str) -> None:
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")
        put(routing(batch), "routing")
        put(quotes(batch), "prices")
        put(company_records(batch), "companies")
        for kind, topic in schemas.TOPICS.items():
            put(decode.decode_statements(batch, kind, keep=("topic", "kpartition", "koffset")),
                f"statements_{kind}")
    finally:
        batch.unpersist()


def run_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
               glob: str = "market_messages.parquet", max_files: int | None = None) -> DataFrame:
    """Process every available message once (``availableNow``) and return the routing table."""
    q = (message_stream(spark, source, glob, max_files).writeStream
         .foreachBatch(lambda df, i: route_batch(df, i, out_dir))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{out_dir}/routing").select("topic", "kpartition", "koffset", "family", "parsed")


def run_raw_archive(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                    glob: str = "market_messages.parquet", max_files: int | None = None) -> DataFrame:
    """Archive every value unchanged under year=/month=/day= of its UTC message time.

    The file sink's own commit log makes the archive exactly-once across restarts.
    """
    s = message_stream(spark, source, glob, max_files).select(
        "topic", "kpartition", "koffset", "value",
        F.year("published_at").alias("year"), F.month("published_at").alias("month"),
        F.dayofmonth("published_at").alias("day"))
    q = (s.writeStream.format("parquet").partitionBy("year", "month", "day")
         .option("path", out_dir).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out_dir).select("topic", "kpartition", "koffset", "value", "year", "month", "day")
