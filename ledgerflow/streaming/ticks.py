"""Daily closes maintained from the trade stream, exactly once, late trades included.

Each micro-batch appends only trades not yet stored (an anti-join against the stored trades
of the same days, whose folders are selected by a partition filter), then recomputes the
closes of every day the batch touched and overwrites just those day partitions. The first batch
holds every trade of its days, so their closes come from the batch itself and its stored trades
are not read back. Re-running a batch after a failure is harmless: its trades are already stored
and its days are recomputed to the same values. No watermark is used, so a trade arriving days
late still updates its day.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import prices
from ledgerflow.session import use_utc

TICK_SCHEMA = T.StructType([
    T.StructField("tick_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()), T.StructField("venue", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def apply_batch(batch: DataFrame, trades_dir: str, closes_dir: str) -> None:
    """Merge one batch of raw ticks into the stored trades and refresh the days it touched."""
    spark = batch.sparkSession
    fresh = prices.unique_trades(prices.valid_trades(batch)).cache()
    try:
        # The batch's distinct trading days: at most one per calendar day, so a small list.
        days = [r["trade_date"] for r in fresh.select("trade_date").distinct().collect()]
        if not days:
            return
        touched = F.col("trade_date").isin(days)
        if _exists(spark, trades_dir):
            stored = spark.read.parquet(trades_dir).where(touched).alias("s")
            same = [F.col("f.trade_date") == F.col("s.trade_date")] + [
                F.col(f"f.{c}").eqNullSafe(F.col(f"s.{c}")) for c in prices.TRADE_FIELDS]
            cond = same[0]
            for c in same[1:]:
                cond = cond & c
            new = fresh.alias("f").join(stored, cond, "left_anti")
            new.write.mode("append").partitionBy("trade_date").parquet(trades_dir)
            trades = spark.read.parquet(trades_dir)
        else:
            fresh.write.mode("append").partitionBy("trade_date").parquet(trades_dir)
            trades = fresh
        closes = prices.closes_from_trades(trades.where(touched))
        # Closes are one row per symbol and day, so one file per day folder is enough.
        (closes.repartition("trade_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("trade_date").parquet(closes_dir))
    finally:
        fresh.unpersist()


def run_daily_closes(spark: SparkSession, ticks_source: str, out_dir: str, checkpoint: str,
                     glob: str = "price_ticks.parquet", max_files: int | None = None) -> DataFrame:
    """Run the stream until every available tick file is processed; return the closes."""
    use_utc(spark)
    reader = spark.readStream.schema(TICK_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    trades_dir, closes_dir = f"{out_dir}/trades", f"{out_dir}/closes"
    q = (reader.parquet(f"{ticks_source.rstrip('/')}/{glob}*").writeStream
         .foreachBatch(lambda df, _id: apply_batch(df, trades_dir, closes_dir))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(closes_dir).select("symbol", "trade_date", "close", "n_trades", "volume")
