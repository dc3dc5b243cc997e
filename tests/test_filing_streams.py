"""Streams that follow filings, run over logs that grow, on messages made up for the tests."""

import json
from datetime import datetime, timezone

import pytest
from ledgerflow.plans import markets, warehouse
from tests import builders

CUTOFF = datetime(2025, 1, 9, tzinfo=timezone.utc)


def land(spark, folder, rows):
    spark.createDataFrame(rows, builders.MESSAGE_DDL).coalesce(1).write.mode("append").parquet(f"{folder}/market_messages.parquet")


@pytest.fixture(scope="module")
def messages():
    """Planted filings, one restated after three years, one without a quarter and one that is no JSON."""
    rows = builders.planted_messages(n_symbols=3, n_quarters=10)
    late = builders.income_object("T000", 2020, 1, 5, acceptedDate="2023-01-01 08:00:00")
    odd = [json.dumps(late), json.dumps(dict(late, period=None)), "not json", json.dumps(dict(late, acceptedDate=None, revenue=6))]
    return rows + [("fin.income", 9, k, "T000", value, datetime(2025, 3, 1, tzinfo=timezone.utc)) for k, value in enumerate(odd)]


def test_newest_filings_equal_a_batch_run_after_each_restart(spark, messages, tmp_path):
    folder, out = str(tmp_path / "log"), str(tmp_path / "out")
    for number in range(3):  # later files hold older messages too
        land(spark, folder, messages[number::3])
        found = markets.newest_filings_stream(spark, folder, out)
        expected = warehouse.latest_filings(spark, folder)
        assert sorted(map(str, found.select(expected.columns).collect())) == sorted(map(str, expected.collect()))
    again = markets.newest_filings_stream(spark, folder, out)
    assert again.count() == found.count() and again.where("n_versions = 4").count() == 1
