"""Inputs that arrive in many files, hard texts in snapshots, repaired income numbers, ties."""

import numpy as np
import pandas as pd

from ledgerflow import schemas
from ledgerflow.operators import decode
from ledgerflow.plans import forecasting, markets
from ledgerflow.sources import files
from tests.compare import assert_same_rows


def test_streams_read_tables_of_many_files(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    for name in ("market_messages", "price_ticks"):
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (markets.stream_ingest, markets.raw_lake_sink, markets.daily_closes):
        one = query(spark, folder).collect()
        assert one
        assert_same_rows(query(spark, str(tmp_path)).collect(), one, query.__name__)


def test_snapshots_keep_every_text(spark, tmp_path):
    texts = [" padded ", "", None, 'quo"ted\\"', "line\nbreak\r\n", " ", "a,b", '"', "null"]
    rows = spark.createDataFrame([(t, k) for k, t in enumerate(texts)] + [(None, None)], "text string, n int")
    files.write_snapshot(rows, str(tmp_path / "snapshot"))
    assert_same_rows(files.read_snapshot(spark, str(tmp_path / "snapshot"), rows.schema).collect(), rows.collect())


def test_income_repair(spark):
    """The third value is deliberately broken, and the second holds the wrapper as text."""
    values = ['{"symbol": "A", "revenue": np.float64(5), "eps": np.float64(-1.5e1)}', '{"symbol": "np.float64(1)", "eps": 2}',
              '{"symbol": "C", "eps": np.float64(1)', '{"eps": np.float64( 1)}', None]
    rows = spark.createDataFrame([(schemas.TOPICS[schemas.INCOME], 0, k, v) for k, v in enumerate(values)],
                                 "topic string, kpartition int, koffset long, value string")
    found = {r.koffset: (r.symbol, r.revenue, r.eps, r.n_repaired) for r in decode.repaired_income(rows).collect()}
    none = (None, None, None, 0)
    assert found == {0: ("A", 5, -15.0, 2), 1: ("np.float64(1)", None, 2.0, 0), 2: none, 3: none, 4: none}


def test_forecasts_from_the_repaired_log(spark, data_root, tmp_path):
    log = decode.repaired_log(spark.read.parquet(f"{data_root}/sf0.01/market_messages.parquet"))
    log.write.parquet(f"{tmp_path}/market_messages.parquet")
    rows = forecasting.next_period_forecast(spark, str(tmp_path)).collect()
    assert rows and all(np.isfinite(r.predicted_revenue) for r in rows)
