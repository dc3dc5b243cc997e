"""Streaming restarts, sinks and the producer path on data built here (all made up)."""

import json
import os
import tempfile
from datetime import datetime, timedelta, timezone


from ledgerflow.operators import prices
from ledgerflow.sources import catalog, files, topic_log
from ledgerflow.streaming import ticks, topics
from tests import builders

UTC = timezone.utc
D0 = datetime(2026, 1, 5, 15, 0, tzinfo=UTC)


def test_daily_closes_stream_counts_each_trade_once_across_restarts(spark):
    src = tempfile.mkdtemp()
    out = tempfile.mkdtemp()
    ddl = "tick_id bigint, symbol string, ts timestamp, price double, size bigint, venue string, received_at timestamp"
    batch1 = [(1, "A", D0, 10.0, 5, "X", D0), (2, "A", D0 + timedelta(minutes=1), 11.0, None, "X", D0),
              (3, "A", D0 + timedelta(minutes=2), 0.0, 7, "X", D0)]
    batch2 = [(2, "A", D0 + timedelta(minutes=1), 11.0, None, "X", D0 + timedelta(hours=1)),
              (4, "A", D0 + timedelta(minutes=3), 12.0, 3, "X", D0 + timedelta(days=3))]
    spark.createDataFrame(batch1, ddl).coalesce(1).write.parquet(f"{src}/a")
    ckpt = f"{out}/_ckpt"
    first = ticks.run_daily_closes(spark, f"{src}/a", out, ckpt, glob="*.parquet").collect()
    assert first[0]["close"] == 11.0 and first[0]["n_trades"] == 2 and first[0]["volume"] == 5
    spark.createDataFrame(batch2, ddl).coalesce(1).write.mode("append").parquet(f"{src}/a")
    again = ticks.run_daily_closes(spark, f"{src}/a", out, ckpt, glob="*.parquet").collect()
    assert len(again) == 1 and again[0]["close"] == 12.0 and again[0]["n_trades"] == 3 and again[0]["volume"] == 8
    batch = spark.createDataFrame(batch1 + batch2, ddl)
    batch_rows = prices.daily_closes(batch).select("close", "n_trades", "volume").collect()
    assert [tuple(r) for r in batch_rows] == [(12.0, 3, 8)]


def test_first_closes_come_from_the_batch_at_hand(spark, tmp_path, monkeypatch):
    read_back = []

    def closes(trades, compute=prices.closes_from_trades):
        read_back.append(any("/trades/" in path for path in trades.inputFiles()))
        return compute(trades)

    monkeypatch.setattr(prices, "closes_from_trades", closes)
    ddl = "tick_id bigint, symbol string, ts timestamp, price double, size bigint, venue string, received_at timestamp"
    folders = f"{tmp_path}/trades", f"{tmp_path}/closes"
    found = lambda: sorted(tuple(r) for r in spark.read.parquet(folders[1]).select("symbol", "close", "n_trades", "volume").collect())

    ticks.apply_batch(spark.createDataFrame([(1, "A", D0, None, 5, "X", D0), (2, "A", D0, 0.0, 5, "X", D0)], ddl), *folders)
    assert not os.path.exists(folders[0]) and not read_back  # no usable trade, nothing stored
    first = [(1, "A", D0, 10.0, None, "X", D0), (1, "A", D0, 10.0, None, "X", D0 + timedelta(hours=1)),
             (1, "A", D0, 11.0, 4, "X", D0), (2, "B", D0, 5.0, None, None, D0), (3, "B", None, 6.0, 1, "X", D0)]
    ticks.apply_batch(spark.createDataFrame(first, ddl), *folders)
    assert read_back == [False] and found() == [("A", 11.0, 2, 4), ("B", 5.0, 1, 0)]
    ticks.apply_batch(spark.createDataFrame([first[1], (4, "A", D0, 12.0, 1, "X", D0)], ddl), *folders)
    assert read_back == [False, True] and found() == [("A", 12.0, 3, 5), ("B", 5.0, 1, 0)]


def test_stream_ingest_restart_reads_only_new_messages(spark):
    src = tempfile.mkdtemp()
    out = tempfile.mkdtemp()
    t0 = datetime(2026, 1, 1, tzinfo=UTC)
    first = [("fin.quote", 0, 0, "A", '{"symbol":"A","price":1.5,"volume":10,"timestamp":1767225600}', t0),
             ("fin.company", 0, 0, "A", '{"symbol":"A","companyName":"A Corp"}', t0),
             ("fin.other", 0, 0, "A", "{}", t0)]
    later = [("fin.income", 0, 0, "A", "{bad", t0 - timedelta(days=400))]
    spark.createDataFrame(first, builders.MESSAGE_DDL).coalesce(1).write.parquet(f"{src}/m")
    r1 = topics.run_ingest(spark, f"{src}/m", f"{out}/t", f"{out}/c", glob="*.parquet").collect()
    assert sorted(r["family"] for r in r1) == ["company", "price"]
    spark.createDataFrame(later, builders.MESSAGE_DDL).coalesce(1).write.mode("append").parquet(f"{src}/m")
    r2 = topics.run_ingest(spark, f"{src}/m", f"{out}/t", f"{out}/c", glob="*.parquet").collect()
    assert len(r2) == 3 and [r["parsed"] for r in r2 if r["topic"] == "fin.income"] == [False]
    q = spark.read.parquet(f"{out}/t/prices").first()
    assert q["price"] == 1.5 and q["volume"] == 10 and q["quote_time"] == datetime(2026, 1, 1)
    arch = topics.run_raw_archive(spark, f"{src}/m", f"{out}/a", f"{out}/ac", glob="*.parquet")
    again = topics.run_raw_archive(spark, f"{src}/m", f"{out}/a", f"{out}/ac", glob="*.parquet")
    assert again.count() == 4 and set((r["year"], r["month"]) for r in arch.collect()) == {(2026, 1), (2024, 11)}


def test_csv_sinks_and_catalog(spark):
    d = tempfile.mkdtemp()
    df = spark.createDataFrame([("k", None, "")], "a string, b string, c string")
    files.write_snapshot(df, f"{d}/snap", single_part=True)
    part = [p for p in os.listdir(f"{d}/snap") if p.startswith("part-")][0]
    assert open(f"{d}/snap/{part}").read() == 'a,b,c\nk,,""\n'
    files.write_report(df, f"{d}/rep")
    part = [p for p in os.listdir(f"{d}/rep") if p.startswith("part-")][0]
    assert open(f"{d}/rep/{part}").read() == "a,b,c\nk,null,\n"
    assert [r["line_text"] for r in files.report_lines(spark, f"{d}/rep").collect()] == ["k,null,"]
    df.write.parquet(f"{d}/t")
    catalog.register_table(spark, "testdb.some_table", f"{d}/t", df.schema)
    assert spark.table("TESTDB.Some_Table").count() == 1


class CountingTransport:
    """Made-up replies by path; every request leaves a line in a file."""

    def __init__(self, replies, log):
        self.replies, self.log = replies, log

    def get(self, path):
        with open(self.log, "a") as f:
            f.write(path + "\n")
        return self.replies.get(path.split("=")[1], (None, None, "ConnectionError: made up"))


def test_profile_lookups_retry_in_landed_rounds(spark, tmp_path):
    from ledgerflow.sources import http
    replies = {"A": (200, '[{"price": 12.5}]', None), "EMPTY": (200, "[]", None), "BUSY": (429, "{}", None), "TEXT": (200, "<html>", None)}
    service = http.profile_service(CountingTransport(replies, str(tmp_path / "log")), partitions=2)
    symbols = spark.createDataFrame([(s,) for s in ("A", "A", "EMPTY", "BUSY", "TEXT", "GONE", " ", "", None)], "symbol string")
    waits = []
    landed = http.fetch_profiles(symbols, service, str(tmp_path / "landed"), sleep=waits.append)
    expected = {("A", 1), ("EMPTY", 1), *((s, k) for s in ("BUSY", "TEXT", "GONE") for k in (1, 2, 3))}
    for _ in range(2):
        rows = landed.collect()
        assert {(r.symbol, r.attempt) for r in rows} == expected and len(rows) == len(expected)
    assert waits == [1.0, 2.0]
    assert len((tmp_path / "log").read_text().splitlines()) == len(expected)


def test_profile_lookups_replayed_from_landed_replies(spark, tmp_path):
    from ledgerflow.operators import reports
    from ledgerflow.sources import http
    good = '[{"marketCap": 5000000000000, "price": 12.5}]'
    landed = spark.createDataFrame([("A", 1, None, "timeout", None), ("A", 1, 200, None, "[{"), ("A", 2, 200, None, good), ("A", 3, 200, None, "[]"), ("B", 1, None, "timeout", None)],
                                   "symbol string, attempt int, status int, error string, body string").selectExpr("*", "timestamp'2026-01-01' as fetched_at")
    found = http.fetch_profiles(landed.select("symbol"), http.replayed(landed), str(tmp_path / "landed"), sleep=lambda s: None)
    assert sorted((r.symbol, r.attempt, r.error) for r in found.collect()) == [
        ("A", 1, "timeout"), ("A", 2, None), ("A", 3, None), ("B", 1, "timeout"), ("B", 2, "no reply"), ("B", 3, "no reply")]
    caps = {r.symbol: r.current_market_cap for r in reports.profile_outcomes(found).collect()}
    assert caps == {"A": "5000000000000", "B": None}


def test_broker_records_have_the_columns_of_the_landed_log(spark):
    from ledgerflow import schemas
    record = spark.createDataFrame([(bytearray(b"K"), bytearray("{é}".encode()), "fin.income", 3, 7)], "key binary, value binary, topic string, partition int, offset long")
    found = topic_log.from_kafka(record.selectExpr("*", "timestamp'2026-01-01' as timestamp", "0 as timestampType"))
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in schemas.MESSAGE_SCHEMA]
    assert found.first()[:5] == ("fin.income", 3, 7, "K", "{é}")
    options = topic_log.kafka_options("host:9092", ["a", "b"], {"a": {0: 5}, "b": {0: -2}}, "latest")
    assert options == {"kafka.bootstrap.servers": "host:9092", "subscribe": "a,b", "startingOffsets": '{"a": {"0": 5}, "b": {"0": -2}}', "endingOffsets": "latest"}
    assert "endingOffsets" not in topic_log.kafka_options("host:9092", ["a"])


def test_offsets_are_dense_per_partition_over_many_tasks(spark):
    rows = [(i, o, "fin.income", f"K{i % 13}", "{}") for i in range(300) for o in range(2)]
    new = spark.createDataFrame(rows, "reply_id bigint, ordinal int, topic string, key string, value string")
    existing = spark.createDataFrame([("fin.income", p, 9) for p in range(3)], "topic string, kpartition int, koffset bigint")
    out = topic_log.assign_offsets(new.repartition(7), existing, 3, ["reply_id", "ordinal"]).collect()
    by_part = {}
    for r in out:
        by_part.setdefault(r["kpartition"], []).append((r["reply_id"], r["ordinal"], r["koffset"]))
    assert sum(len(v) for v in by_part.values()) == 600
    for part, v in by_part.items():
        v.sort()
        assert [o for _, _, o in v] == list(range(10, 10 + len(v)))
