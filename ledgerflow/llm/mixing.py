"""Mixing sources to target weights: which documents to take, and how often.

The mix takes every document of a source a whole number of times and fills the rest of the
source's budget with documents of small hash. The hash threshold that meets the budget is
found with histograms: sizes are summed by source and hash bucket, and only the bucket in
which the running sum crosses the budget is split further. Nothing is sorted but histograms,
and a larger budget takes every document that a smaller one takes.

Whole documents leave a gap below the budget. It is closed with further, higher thresholds
that hold only for documents no larger than the gap, so long documents don't keep a small
source from its target. Where the next document would miss the budget by less than leaving it
out does, it is taken too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import written

WORD = r"[^ \t\n\x0B\f\r]+"
HASH_BITS = 62
LEVEL_BITS = 12


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
        most_repeats: int = 2, refinements: int = 3) -> DataFrame:
    """``docs`` with size, source_size, target and copies (times the mix takes the row).

    Sources take ``weights`` in turn, by code point with null last, of ``share`` times the
    words of all documents. No source gets more than ``most_repeats`` times its own words;
    what it can't use goes to the others by weight.

    Null and empty texts have size 0 and are taken as often as the source as a whole. Rows
    equal in ``doc_id`` and text are taken or left together. The choice depends on the rows
    alone, not on their order or partitions. All columns of ``docs`` are kept; those named
    like an added one are replaced. An empty table gives no rows.
    """
    added = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*added)
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    sizes = written(docs.select("source", size.alias("size"), place.alias("place")), "document-sizes")
    targets = written(source_targets(sizes, weights, share, most_repeats), "source-targets")
    rows = sizes.where("size > 0").join(targets, F.col("source").eqNullSafe(F.col("source_name"))).select("rank", "size", "place")

    gaps = targets.where("source_size > 0").select(
        "rank", (F.col("target") % F.col("source_size")).alias("gap"))
    steps = []
    for k in range(refinements):
        step = written(_thresholds(rows, gaps), f"thresholds-{k}")
        steps.append(step)
        known = rows.join(step, "rank")
        taken = (F.col("size") <= F.col("most")) & (F.col("place") < F.col("below"))
        used = known.groupBy("rank").agg(F.sum(F.when(taken, F.col("size")).otherwise(0)).alias("used"))
        gaps = step.join(used, "rank").select("rank", (F.col("most") - F.col("used")).alias("gap"))
        rows = known.where(~taken).select("rank", "size", "place")
    smallest = rows.groupBy("rank").agg(F.min(F.struct("size", "place")).alias("next")).join(gaps, "rank")
    steps.append(written(smallest.where("next.size < 2 * gap").select(
        "rank", F.col("next.size").alias("most"), (F.col("next.place") + 1).alias("below")), "thresholds-over"))

    wide = targets
    for k, step in enumerate(steps):
        wide = wide.join(step.select("rank", F.struct("most", "below").alias(f"step_{k}")), "rank", "left")
    steps_of = F.array(*[F.col(f"step_{k}") for k in range(len(steps))])
    plan = written(wide.select("source_name", "source_size", "target", steps_of.alias("steps")), "mixing-plan")

    found = docs.withColumns({"size": size, "_place": place}).join(
        plan.withColumnRenamed("source_name", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    chosen = F.exists("steps", lambda s: (F.col("size") <= s["most"]) & (F.col("_place") < s["below"]))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return found.withColumn("copies", (whole + F.when(chosen & (F.col("size") > 0), 1).otherwise(0)).cast("long")).drop(
        "_source", "_place", "steps")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_repeats: int) -> DataFrame:
    """rank, source_name, source_size and target of each source.

    Sources reach their cap in the order of cap over weight. With the first ones capped, the
    others share what is left at one rate; the right rate is the first that caps nobody else.
    The windows here see one row per source.
    """
    order = Window.orderBy(F.col("source_name").asc_nulls_last())
    unit = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = (sizes.groupBy(F.col("source").alias("source_name")).agg(F.sum("size").alias("source_size"))
               .withColumn("rank", F.row_number().over(order) - 1)
               .withColumn("weight", unit)
               .withColumn("cap", F.col("source_size") * most_repeats))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    before, everyone = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("cap").over(before), F.lit(0))
    rate = left / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    rated = sources.withColumn("rate", rate)
    fits = F.when(F.col("rate") <= F.col("cap") / F.col("weight"), F.col("rate"))
    return rated.withColumn("rate", F.max(fits).over(everyone)).select(
        "rank", "source_name", "source_size",
        F.least(F.col("cap").cast("double"), F.coalesce(F.col("weight") * F.col("rate"), F.col("cap"))).alias("target"))


def _thresholds(rows: DataFrame, gaps: DataFrame) -> DataFrame:
    """rank, most, below: rows of at most ``most`` words and a place under ``below`` fill the
    gap as far as whole hash values do."""
    limits = gaps.select("rank", F.col("gap").alias("most"), F.col("gap").alias("room"), F.lit(0).cast("long").alias("bucket"))
    fits = rows.join(gaps, "rank").where("size <= gap").select("rank", "size", "place")
    last = 0
    for bits in (LEVEL_BITS, 2 * LEVEL_BITS, HASH_BITS):
        inside = fits.join(limits, "rank")
        if last:
            inside = inside.where(F.shiftright("place", HASH_BITS - last) == F.col("bucket"))
        sums = inside.groupBy("rank", F.shiftright("place", HASH_BITS - bits).alias("at")).agg(
            F.sum("size").alias("size"), F.first("room").alias("room"))
        upto = F.sum("size").over(Window.partitionBy("rank").orderBy("at"))
        crossing = sums.withColumn("upto", upto).where("upto > room").groupBy("rank").agg(
            F.min_by(F.struct("at", (F.col("room") - F.col("upto") + F.col("size")).alias("room")), "at").alias("edge"))
        limits = written(limits.select("rank", "most").join(crossing, "rank", "left").select(
            "rank", "most", F.col("edge.room").alias("room"), F.col("edge.at").alias("bucket")), f"histogram-{bits}")
        last = bits
    return limits.select("rank", "most", F.coalesce("bucket", F.lit(2**63 - 1)).alias("below"))
