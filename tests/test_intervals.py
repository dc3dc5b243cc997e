"""Ranges of forecasts, on company series made up for the tests."""

import random
from datetime import date

import pytest

from ledgerflow.operators import intervals

CLEAN = ("symbol string, fiscalYear string, period string, date date, revenue long, netIncome long, epsDiluted double, "
         "gross_margin double, operating_margin double")


def series(n_symbols, n_quarters):
    rng = random.Random(3)
    return [(f"S{s}", str(2015 + k // 4), f"Q{k % 4 + 1}", date(2015 + k // 4, k % 4 * 3 + 1, 15), int(1e6 * rng.uniform(1, 2)),
             int(rng.gauss(0, 1000)), rng.gauss(1, 0.3), 0.5, 0.2) for s in range(n_symbols) for k in range(n_quarters)]


@pytest.fixture(scope="module")
def scored(spark):
    return intervals.scored_in_time(spark.createDataFrame(series(100, 13), CLEAN), num_trees=5).cache()


def test_ranges_hold_the_stated_share(scored):
    rows = {level: {(r.symbol, r.fiscalYear, r.period, r.target): r for r in intervals.with_ranges(scored, level).collect()} for level in (0.5, 0.8, 0.9)}
    for level, found in rows.items():
        assert len(found) == 100 * 11 * 3 and all(r.lower <= r.predicted <= r.upper for r in found.values())
        for target in ("revenue", "netIncome", "epsDiluted"):
            known = [r for r in found.values() if r.target == target and r.actual is not None]
            assert len(known) == 100 * 10
            assert sum(r.lower <= r.actual <= r.upper for r in known) / len(known) == pytest.approx(level, abs=0.05)
    assert all(rows[0.5][k].upper <= rows[0.8][k].upper <= rows[0.9][k].upper and rows[0.8][k].lower >= rows[0.9][k].lower for k in rows[0.5])


def test_later_quarters_change_no_earlier_forecast(spark, scored):
    fewer = [r for r in series(100, 13) if r[3] < date(2016, 1, 1)]
    early = intervals.scored_in_time(spark.createDataFrame(fewer, CLEAN), num_trees=5).where("actual IS NOT NULL")
    assert early.count() == 100 * 2 * 3 and early.exceptAll(scored).count() == 0


def test_too_few_quarters(spark):
    count = lambda n: intervals.with_ranges(intervals.scored_in_time(spark.createDataFrame(series(4, n), CLEAN), num_trees=2)).count()
    assert (count(2), count(3)) == (0, 4 * 3)
