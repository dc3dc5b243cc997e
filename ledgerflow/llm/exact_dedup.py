"""Exact duplicates: which rows carry the same text, and which row of each group stays.

Two texts are equal when they are identical after deleting all white space (space, tab, line
feed, vertical tab, form feed, carriage return). Of equal texts the one with the most code
points before that deletion stays, then the smallest ``doc_id``.

Digests that a large share of the rows carries are found with a Misra-Gries summary. Their
groups are few, so the exact winners are broadcast and those rows never enter a shuffle; all
other digests meet in an ordinary one, where no group is large. The summary only steers: a
digest it misses or reports wrongly gets the same answer by the other way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import written

SPACES = " \t\n\x0b\x0c\r"


def exact_groups(docs: DataFrame, heavy_share: float = 0.002) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    ``heavy_share`` is the share of all rows from which a digest is sure to be handled by
    broadcast; at most ``1 / heavy_share`` digests are.

    Null text counts as empty, and all empty texts are equal. Among rows that tie in length
    and ``doc_id`` (repeated rows) exactly one stays; a null ``doc_id`` loses ties and can be
    the ``keep_id`` of a group. Other columns are ignored. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select(
        "doc_id",
        F.unhex(F.sha2(F.translate(text, SPACES, ""), 256)).alias("digest"),
        F.char_length(text).cast("long").alias("n_chars"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("short", F.xxhash64("digest")), "text-digests")

    frequent = rows.stat.freqItems(["short"], heavy_share).select(F.explode("short_freqItems").alias("short"))
    heavy = _winners(rows.join(F.broadcast(frequent), "short", "left_semi"))
    heavy = written(heavy, "frequent-digests")
    by_broadcast = rows.join(F.broadcast(heavy), "digest")
    light = rows.join(F.broadcast(heavy.select("digest")), "digest", "left_anti")
    shared = written(_winners(light).where("group_size > 1"), "shared-digests")
    by_shuffle = light.join(shared, "digest", "left")

    return by_broadcast.unionByName(by_shuffle).select(
        "doc_id",
        F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("best").isNull() | (F.col("best.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _winners(rows: DataFrame) -> DataFrame:
    """Size and staying row of each digest; combined on every executor before the shuffle."""
    rank = F.struct("n_chars", (-F.col("doc_id")).alias("rank"), (-F.col("row")).alias("row"))
    return rows.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), F.max(rank).alias("top")).select(
        "digest", "group_size",
        F.struct((-F.col("top.rank")).alias("doc_id"), (-F.col("top.row")).alias("row")).alias("best"))
