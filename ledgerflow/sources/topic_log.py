"""An append-only topic log stored as Parquet, with the columns of a message broker's log.

Appends go to a new segment folder through Spark's file commit protocol, so a retried task
neither loses nor doubles messages. Offsets continue each (topic, partition) from the
current maximum and are numbered in a fixed order of the source rows from a checkpointed
layout, so recomputing a segment gives the same offsets. A broker can take the place of the folder through Spark's
``kafka`` sink with the same columns.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.session import checkpoint_root

LOG_COLUMNS = [f.name for f in schemas.MESSAGE_SCHEMA.fields]


def read_log(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All segments of a topic log as one DataFrame of messages."""
    return spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(*paths)


Offsets = str | dict[str, dict[int, int]]


def kafka_options(servers: str, topics: list[str], starting: Offsets = "earliest", ending: Offsets | None = None) -> dict[str, str]:
    """Options of Spark's ``kafka`` source.

    Offsets are ``earliest``, ``latest`` or one for each partition of each topic, where -2 stands
    for the earliest and -1 for the latest. Only bounded reads have ending ones.
    """
    text = lambda offsets: offsets if isinstance(offsets, str) else json.dumps(
        {topic: {str(partition): offset for partition, offset in parts.items()} for topic, parts in offsets.items()})
    options = {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics), "startingOffsets": text(starting)}
    return options if ending is None else options | {"endingOffsets": text(ending)}


def from_kafka(records: DataFrame) -> DataFrame:
    """Records of a broker with the columns of the landed log."""
    return records.select("topic", F.col("partition").alias("kpartition"), F.col("offset").alias("koffset"), F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"), F.col("timestamp").alias("published_at"))


def read_kafka(spark: SparkSession, servers: str, topics: list[str], starting: Offsets = "earliest", ending: Offsets = "latest") -> DataFrame:
    """Messages between two offsets; needs the Kafka connector on the classpath."""
    return from_kafka(spark.read.format("kafka").options(**kafka_options(servers, topics, starting, ending)).load())


def stream_kafka(spark: SparkSession, servers: str, topics: list[str], starting: Offsets = "earliest", per_batch: int = 1_000_000) -> DataFrame:
    """The same as a stream, with at most ``per_batch`` messages in each micro-batch."""
    return from_kafka(spark.readStream.format("kafka").options(**kafka_options(servers, topics, starting)).option("maxOffsetsPerTrigger", per_batch).load())


def assign_offsets(new: DataFrame, existing: DataFrame | None, partitions: int,
                   order: list[str]) -> DataFrame:
    """Give new messages a partition (hash of the key) and the next offsets in it.

    Offsets are dense per (topic, partition), continue from the existing maximum and follow
    ``order``. No single task sees a whole topic partition: the rows are range-partitioned and
    sorted, checkpointed (so a recomputed stage sees the same layout), and each Spark
    partition's run of rows per (topic, partition) is counted. Those run lengths, a table of
    at most Spark partitions x topic partitions rows, give every run its starting offset,
    and a row's offset is that start plus its position in the run.
    """
    spark = new.sparkSession
    checkpoint_root(spark)
    keys = ["topic", "kpartition", *order]
    keyed = new.withColumn("kpartition", F.when(F.col("key").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64("key"), F.lit(partitions))).cast("int"))
    n_parts = max(1, spark.sparkContext.defaultParallelism)
    ordered = (keyed.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id())
               .checkpoint())
    runs = (ordered.groupBy("topic", "kpartition", "_pid")
            .agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("topic", "kpartition").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if existing is not None:
        base = existing.groupBy("topic", "kpartition").agg((F.max("koffset") + 1).alias("_base"))
        runs = runs.join(base, ["topic", "kpartition"], "left")
    else:
        runs = runs.withColumn("_base", F.lit(0).cast("bigint"))
    runs = runs.select("topic", "kpartition", "_pid", "_first",
                       (F.coalesce("_base", F.lit(0)) + F.col("_start")).alias("_run_start"))
    numbered = ordered.join(F.broadcast(runs), ["topic", "kpartition", "_pid"])
    offset = F.col("_run_start") + F.col("_mono") - F.col("_first")
    return numbered.withColumn("koffset", offset.cast("bigint")).drop("_pid", "_mono", "_first", "_run_start")


def append(new: DataFrame, log_dir: str, existing: DataFrame | None = None, partitions: int = 6,
           order: tuple[str, ...] = ("reply_id", "ordinal"), published_at=None) -> str:
    """Append messages (topic, key, value plus ``order`` columns) as a new log segment.

    Returns the segment path. Nothing is collected on the driver.
    """
    stamped = assign_offsets(new, existing, partitions, list(order)).withColumn(
        "published_at", published_at if published_at is not None else F.current_timestamp())
    segment = f"{log_dir.rstrip('/')}/segment-{uuid.uuid4().hex[:12]}"
    stamped.select(*LOG_COLUMNS, *order).write.mode("errorifexists").parquet(segment)
    return segment


def append_to_kafka(new: DataFrame, bootstrap_servers: str) -> None:
    """Publish messages (topic, key, value) to a broker; needs the Kafka connector on the classpath."""
    (new.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())
