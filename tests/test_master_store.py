"""The stored master table and its feed against full rebuilds, on filings made up for the tests."""

import json
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from ledgerflow.operators import warehouse
from ledgerflow.sources import master_store
from tests import builders

NIGHTS = [date(2026, 1, d) for d in (5, 6, 9, 10)]
FLAGS = ["has_income", "has_balance", "has_cash"]


def filings():
    """(night, topic, object): first filings, copies, restatements, late old versions and bad values."""
    a = builders.income_object("A", 2024, 1, 100)
    restated = dict(a, revenue=90, acceptedDate="2025-01-01 08:00:00")
    rows = [(0, "fin.income", a), (0, "fin.income", builders.income_object("B", 2024, 1, 50)), (0, "fin.balance", builders.balance_object("C", 2024, 2, 900, 30)),
            (1, "fin.income", a), (1, "fin.income", restated), (1, "fin.cashflow", builders.cash_object("A", 2024, 1, 40, -5, None)),
            (2, "fin.income", dict(a, revenue=1)), (2, "fin.income", "not json"), (2, "fin.income", dict(a, symbol=None)),
            (3, "fin.income", dict(restated, revenue=None, acceptedDate="2025-02-01 08:00:00")), (3, "fin.income", builders.income_object("D", 2023, 4, 7))]
    at = lambda night, k: datetime.combine(NIGHTS[night], datetime.min.time(), timezone.utc) + timedelta(hours=23, minutes=20 * k)
    return [(topic, 0, k, "k", value if isinstance(value, str) else json.dumps(value), at(night, k)) for k, (night, topic, value) in enumerate(rows)]


def rebuilt(log, night):
    """The master table of all messages up to a night, by symbol and quarter."""
    rows = warehouse.master_table(log.where(F.to_date(F.expr("published_at - interval 12 hours")) <= F.lit(night)))
    return {(r.symbol, r.qidx): r.asDict() for r in rows.select(warehouse.MASTER_COLUMNS).collect()}


def test_each_night_equals_a_rebuild_and_feeds_only_its_changes(spark, tmp_path):
    log, store = spark.createDataFrame(filings(), builders.MESSAGE_DDL), str(tmp_path / "store")
    amounts = [c for c in warehouse.MASTER_COLUMNS[4:] if c not in FLAGS]
    before, expected = {}, set()
    for night in NIGHTS:
        master_store.update(log, store, through=night)
        after = rebuilt(log, night)
        assert {(r.symbol, r.qidx): r.asDict() for r in master_store.master_table(spark, store).select(warehouse.MASTER_COLUMNS).collect()} == after
        for key, row in after.items():
            old = before.get(key, {})
            fields = tuple(sorted(a for a in amounts if row[a] != old.get(a)))
            if fields or any(row[f] != old.get(f, False) for f in FLAGS):
                expected.add((night, *key, "changed" if old else "added", fields, *[row[f] for f in FLAGS]))
        before = after
        feed = master_store.change_feed(spark, store).collect()
        assert {(r.night, r.symbol, r.qidx, r.change, tuple(f for f in r.changed_fields if f in amounts), *r[5:]) for r in feed} == expected
        assert len(feed) == len(expected) and all(r.changed_fields == sorted(r.changed_fields) for r in feed)
    assert {r.night for r in feed} == {NIGHTS[0], NIGHTS[1], NIGHTS[3]}
    assert not master_store.update(log, store)

    at_once = str(tmp_path / "at-once")
    master_store.update(log, at_once, buckets=3)
    assert sorted(master_store.change_feed(spark, at_once).collect()) == sorted(feed)


def test_only_buckets_of_new_symbols_are_written(spark, tmp_path):
    log, store = spark.createDataFrame(filings(), builders.MESSAGE_DDL), str(tmp_path / "store")
    for night in NIGHTS:
        master_store.update(log, store, through=night)
    first, second, *_ = master_store.commits(spark, store)
    assert len(first.buckets) == 3 and len(second.buckets) == 1 and set(second.buckets) < set(first.buckets)


def test_a_run_without_its_commit_is_not_read(spark, tmp_path):
    log, store = spark.createDataFrame(filings(), builders.MESSAGE_DDL), str(tmp_path / "store")
    assert master_store.change_feed(spark, store).count() == 0 and master_store.master_table(spark, store).count() == 0
    master_store.update(log, store, through=NIGHTS[0])
    rows = master_store.change_feed(spark, store).count()
    spark.createDataFrame([], master_store.CHANGES).write.parquet(f"{store}/changes/stopped")
    spark.range(3).write.parquet(f"{store}/state/stopped")
    assert master_store.change_feed(spark, store).count() == rows and master_store.master_table(spark, store).count() == 3
