"""Filings, holdout split and the quarterly warehouse on rows built here (all made up)."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from ledgerflow.operators import features, filings, warehouse
from tests import builders

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def msgs(spark, rows):
    return spark.createDataFrame([(t, 0, i, k, v, T0) for i, (t, k, v) in enumerate(rows)], builders.MESSAGE_DDL)


def inputs(spark, rows):
    return spark.createDataFrame(rows, "symbol string, fiscalYear string, period string, date string, revenue bigint, "
                                       "netIncome bigint, epsDiluted double, grossProfit bigint, operatingIncome bigint")


def test_drop_incomplete_removes_zero_revenue_and_impossible_dates(spark):
    df = inputs(spark, [("A", "2024", "Q1", "2024-03-31", 10, 1, 1.0, 5, 2),
                        ("A", "2024", "Q2", "2024-06-30", 0, 1, 1.0, 5, 2),
                        ("A", "2024", "Q3", "2024-02-30", 10, 1, 1.0, 5, 2),
                        ("A", "2024", "Q4", " 2024-12-31 ", 10, 1, float("nan"), 5, 2)])
    kept = filings.drop_incomplete(df).collect()
    assert [r["period"] for r in kept] == ["Q1"]


def test_lag_is_positional_and_drops_first_row(spark):
    df = inputs(spark, [("A", "2024", q, d, r, 1, 1.0, 5, 2) for q, d, r in
                        [("Q1", "2024-03-31", 100), ("Q2", "2024-06-30", 110), ("Q4", "2024-12-31", 150)]])
    lagged = {r["period"]: r for r in filings.lag_features(filings.drop_incomplete(df)).collect()}
    assert set(lagged) == {"Q2", "Q4"} and lagged["Q4"]["revenue_lag1"] == 110


def master_of(spark, rows):
    return spark.createDataFrame(rows, "symbol string, qidx int, revenue bigint, operatingIncome bigint, eps double, "
                                       "netIncome bigint, totalDebt bigint, totalStockholdersEquity bigint, "
                                       "operatingCashFlow bigint, capitalExpenditure bigint, freeCashFlow bigint")


def test_growth_is_gap_aware_and_uses_absolute_prior(spark):
    m = master_of(spark, [("A", 8000, 100, -10, 1.0, 5, 10, -5, 10, -3, None),
                          ("A", 8001, 110, 5, 1.1, 0, 10, 0, None, -3, None),
                          ("A", 8003, 150, 6, 1.2, 5, None, 5, 10, -3, 4)])
    g = {r["qidx"]: r for r in features.revenue_growth(m).collect()}
    assert abs(g[8001]["revenue_qoq"] - 0.1) < 1e-12 and g[8003]["revenue_qoq"] is None
    op = {r["qidx"]: r for r in features.operating_income_growth(m).collect()}
    assert op[8001]["op_income_qoq"] == 1.5
    de = {r["qidx"]: r["debt_to_equity"] for r in features.debt_to_equity(m).collect()}
    assert de[8000] == -2.0 and de[8001] is None and de[8003] is None
    fcf = {r["qidx"]: (r["free_cash_flow"], r["is_reported"]) for r in features.free_cash_flow(m).collect()}
    assert fcf == {8000: (7, False), 8001: (None, False), 8003: (4, True)}
    nm = {r["qidx"]: r["net_margin"] for r in features.net_margin(m).collect()}
    assert nm[8001] == 0.0 and abs(nm[8000] - 0.05) < 1e-12


def test_fill_missing_quarters_inserts_and_carries_forward(spark):
    m = master_of(spark, [("A", 8000, 100, 1, 1.0, 1, 1, 1, 1, 1, 1), ("A", 8003, None, 1, 1.0, 1, 1, 1, 1, 1, 1)])
    got = {r["qidx"]: r for r in warehouse.fill_missing_quarters(m).collect()}
    assert sorted(got) == [8000, 8001, 8002, 8003]
    assert got[8001]["is_missing"] and got[8001]["revenue"] is None and got[8001]["revenue_carried"] == 100
    assert not got[8003]["is_missing"] and got[8003]["revenue_carried"] == 100
    assert got[8002]["fiscal_year"] == 2000 and got[8002]["quarter"] == 3


def test_rolling_window_shrinks_over_gaps(spark):
    m = master_of(spark, [("A", 8000, 100, 1, 1.0, 1, 1, 1, 1, 1, 1), ("A", 8001, 200, 1, 1.0, 1, 1, 1, 1, 1, 1),
                          ("A", 8005, 300, 1, 1.0, 1, 1, 1, 1, 1, 1)])
    got = {r["qidx"]: r for r in features.rolling_averages(m, 4).collect()}
    assert got[8001]["revenue_avg_n"] == 150 and got[8005]["revenue_avg_n"] == 300 and got[8005]["n_obs"] == 1


def test_numeric_cleanup_reads_text_amounts_and_counts_failures(spark):
    obj = builders.income_object("A", 2024, 1, 5)
    obj.update(revenue=" 1,234,567 ", grossProfit="12.5", operatingIncome=7.0, netIncome="n/a", eps="1.25",
               costOfRevenue=None)
    rows = warehouse.cleaned_statements(msgs(spark, [("fin.income", "A", json.dumps(obj))]), "income").collect()
    r = rows[0]
    assert r["revenue"] == 1234567 and r["grossProfit"] is None and r["operatingIncome"] == 7
    assert r["netIncome"] is None and r["eps"] == 1.25 and r["n_failed"] == 2


def test_date_normalization_formats_and_quarters(spark):
    objs = [dict(builders.income_object("A ", 2024, 1, 5), date="03/31/2024", period="1q"),
            dict(builders.income_object("A", 2024, 2, 5), date="20240630", period="FY"),
            dict(builders.income_object("A", 2024, 3, 5), date="2024-13-01", acceptedDate="bad")]
    rows = warehouse.date_normalization(msgs(spark, [("fin.income", "A", json.dumps(o)) for o in objs])).collect()
    by_off = {r["koffset"]: r for r in rows}
    assert by_off[0]["symbol"] == "A" and by_off[0]["quarter"] == 1 and by_off[0]["qidx"] == 4 * 2024
    assert str(by_off[0]["date"]) == "2024-03-31" and str(by_off[1]["date"]) == "2024-06-30"
    assert by_off[1]["quarter"] is None and by_off[1]["qidx"] is None
    assert by_off[2]["date"] is None and by_off[2]["accepted_at"] is None


def test_latest_filings_is_idempotent(spark, planted_dir):
    from ledgerflow.sources import tables
    norm = warehouse.date_normalization(tables.messages(spark, planted_dir))
    once = warehouse.latest_filings(norm, columns=["kpartition", "koffset", "accepted_at", "published_at"])
    twice = warehouse.latest_filings(once.drop("n_versions"),
                                     columns=["kpartition", "koffset", "accepted_at", "published_at"])
    assert sorted(once.drop("n_versions").collect()) == sorted(twice.drop("n_versions").collect())
    assert once.where(F.col("n_versions") == 2).count() > 0


def test_master_table_combines_latest_filings(spark, planted_dir):
    from ledgerflow.sources import tables
    m = warehouse.master_table(tables.messages(spark, planted_dir))
    rows = m.collect()
    assert len(rows) == 6 * 12 and all(r["has_income"] and r["has_balance"] and r["has_cash"] for r in rows)
    expected = {}
    for topic, _, _, key, value, _ in builders.planted_messages():
        obj = json.loads(value)
        q = 4 * int(obj["fiscalYear"]) + int(obj["period"][1]) - 1
        if topic == "fin.income":
            expected[(key, q, "revenue")] = obj["revenue"]
        if topic == "fin.cashflow":
            expected[(key, q, "cf")] = obj["netIncome"]
            expected[(key, q, "fcf")] = obj["freeCashFlow"]
    for r in rows:
        assert r["revenue"] == expected[(r["symbol"], r["qidx"], "revenue")]
        assert r["cf_netIncome"] == expected[(r["symbol"], r["qidx"], "cf")]
        assert r["freeCashFlow"] == expected[(r["symbol"], r["qidx"], "fcf")]


def test_model_vectors_use_training_statistics_only(spark):
    rows = [("A", 8000 + i, float(i), None) for i in range(10)]
    panel = spark.createDataFrame(rows, "symbol string, qidx int, f1 double, f2 double")
    out = {r["qidx"]: r for r in features.model_vectors(panel, cutoff=8004, features=["f1", "f2"]).collect()}
    train_vals = [float(i) for i in range(5)]
    mean = sum(train_vals) / 5
    sd = (sum((v - mean) ** 2 for v in train_vals) / 4) ** 0.5
    assert out[8009]["features"][0] == (9 - mean) / sd and out[8009]["features"][1] == 0.0
    assert out[8004]["is_train"] and not out[8005]["is_train"]
    changed = panel.withColumn("f1", F.when(F.col("qidx") > 8004, F.lit(1e9)).otherwise(F.col("f1")))
    again = {r["qidx"]: r for r in features.model_vectors(changed, cutoff=8004, features=["f1", "f2"]).collect()}
    assert again[8002]["features"] == out[8002]["features"]


def test_chronological_series_numbers_from_zero_and_limits(spark):
    df = inputs(spark, [("A", "2024", f"Q{q}", f"2024-0{q * 2}-15", 10 * q, 1, 1.0, 5, 2) for q in range(1, 5)])
    clean = filings.drop_incomplete(df)
    full = sorted((r["period"], r["position"]) for r in filings.chronological_series(clean).collect())
    assert full == [("Q1", 0), ("Q2", 1), ("Q3", 2), ("Q4", 3)]
    assert sorted(r["position"] for r in filings.chronological_series(clean, 2).collect()) == [0, 1]
    latest = filings.latest_features(clean).first()
    assert latest["period"] == "Q4" and latest["revenue_lag1"] == 40
