"""Forecasts with a range that holds the true value at a stated rate.

Every past quarter is forecast from earlier quarters alone. How far those forecasts missed, as
a share of the company's size, says how wide the range of a later one has to be.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators import filings, forecast
from ledgerflow.session import written

LEARN_FROM = 4  # quarters whose errors set a range: a year, so that each season counts once
SCORED = ("symbol string, fiscalYear string, period string, turn int, target string, last double, actual double, predicted double")


def next_rows(clean: DataFrame) -> DataFrame:
    """Each clean filing's model values as features, with the targets and date of the company's next one."""
    series = Window.partitionBy("symbol").orderBy(*filings.SERIES_ORDER)
    return clean.select(*filings.FILING_KEY, F.array(*[F.col(c).cast("double") for c in filings.MODEL_VALUES]).alias("features"),
                        F.trunc(F.lead("date").over(series), "quarter").alias("quarter"),
                        *[F.lead(F.col(t).cast("double")).over(series).alias(t) for t in forecast.TARGETS])


def scored_in_time(clean: DataFrame, num_trees: int = 20, at_once: int = 4) -> DataFrame:
    """Forecasts of every filing's next one, by forests that saw earlier quarters only.

    ``turn`` numbers the quarters forecast, from 1; the first quarter has nothing to learn from.
    Filings without a next one come last and rest on all rows.
    """
    rows = written(next_rows(clean), "next-rows")
    quarters = [r.quarter for r in rows.select("quarter").distinct().where("quarter IS NOT NULL").orderBy("quarter").collect()]
    if len(quarters) < 2:
        return rows.sparkSession.createDataFrame([], SCORED)

    def score(turn: int) -> DataFrame:
        at = quarters[turn] if turn < len(quarters) else None
        known = F.col("quarter").isNotNull() if at is None else F.col("quarter") < F.lit(at)
        found = forecast.fit_forests(rows.where(known), num_trees).predict(rows.where(F.col("quarter").eqNullSafe(F.lit(at))))
        each = F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col("features")[filings.MODEL_VALUES.index(t)].alias("last"),
                                            F.col(t).alias("actual"), F.col("predicted_" + t).alias("predicted")) for t in forecast.TARGETS]))
        return written(found.select(*filings.FILING_KEY, F.lit(turn).alias("turn"), each.alias("one")).select(*filings.FILING_KEY, "turn", "one.*"), "scored")

    with ThreadPool(at_once) as pool:
        return reduce(DataFrame.unionByName, pool.map(score, range(1, len(quarters) + 1), chunksize=1))


def with_ranges(scored: DataFrame, level: float = 0.8) -> DataFrame:
    """Adds lower and upper to all forecasts but those of the first turn, which set the first ranges.

    A range reaches as far to both sides as the share ``level`` of the errors of the last
    ``LEARN_FROM`` turns did. Errors count relative to the last and the predicted value together,
    or as they are where both are 0.
    """
    size = F.coalesce(F.nullif(F.abs("last") + F.abs("predicted"), F.lit(0.0)), F.lit(1.0))
    errors = scored.where("actual IS NOT NULL").select("target", (F.abs(F.col("actual") - F.col("predicted")) / size).alias("error"),
                                                       F.explode(F.sequence(F.col("turn") + 1, F.col("turn") + LEARN_FROM)).alias("turn"))
    reach = errors.groupBy("target", "turn").agg(F.percentile_approx("error", F.lit(level), F.lit(10_000)).alias("reach"))
    width = F.col("reach") * size
    return scored.join(reach, ["target", "turn"]).select(*filings.FILING_KEY, "target", "actual", "predicted",
                                                         (F.col("predicted") - width).alias("lower"), (F.col("predicted") + width).alias("upper"))
