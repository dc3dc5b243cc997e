"""Forecasts and jobs end to end on the planted panel built by the tests (all made up)."""

import json
import math
from datetime import date, datetime, timezone

import pytest

from ledgerflow.plans import forecasting, jobs, publishing
from tests import builders

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_pooled_forests_beat_the_training_mean(spark, planted_dir):
    split = forecasting._split(spark, planted_dir)
    preds = forecasting.forest_regression(spark, planted_dir).where("target = 'revenue'").collect()
    train = split.where("NOT is_test").select("symbol", "revenue").collect()
    lo, hi = min(r["revenue"] for r in train), max(r["revenue"] for r in train)
    assert preds and all(lo <= p["predicted"] <= hi for p in preds)
    mean = sum(r["revenue"] for r in train) / len(train)
    rmse = math.sqrt(sum((p["actual"] - p["predicted"]) ** 2 for p in preds) / len(preds))
    naive = math.sqrt(sum((p["actual"] - mean) ** 2 for p in preds) / len(preds))
    assert rmse < naive
    table = {r["target"]: r for r in forecasting.holdout_rmse(spark, planted_dir).collect()}
    assert table["revenue"]["n_test"] == len(preds)
    assert table["revenue"]["rmse"] == pytest.approx(rmse, rel=0.05)


def test_next_period_and_single_symbol_forecasts(spark, planted_dir):
    f = forecasting.next_period_forecast(spark, planted_dir).collect()
    assert len(f) == 6 and all(r["revenue_text"].startswith("$") for r in f)
    one = forecasting.single_symbol_forecast(spark, planted_dir, symbol="T001", num_trees=20).first()
    assert one["n_train"] + one["n_test"] == 11 and one["n_test"] == 3
    assert one["rmse_revenue"] >= 0


def test_revenue_forecast_job_per_company(spark, tmp_path):
    replies = [(1, "income-statement", "A", None, T0, 200,
                json.dumps([builders.income_object("A", 2019 + i, 4, 1e9 * (1 + 0.1 * i), period="FY")
                            for i in range(6)])),
               (2, "income-statement", "B", None, T0, 200,
                json.dumps([builders.income_object("B", 2024, 4, 5e9, period="FY")])),
               (3, "income-statement", "C", None, T0, 500, "{}")]
    folder = builders.write_tables(spark, str(tmp_path), replies=replies)
    rows = {r["symbol"]: r for r in publishing.revenue_forecast_job(spark, folder, num_trees=25).collect()}
    assert set(rows) == {"A", "B"}
    assert rows["B"]["predicted_revenue"] is None and rows["B"]["rmse_revenue"] is None
    a = rows["A"]
    assert 1e9 <= a["predicted_revenue"] <= 1.5e9 and a["rmse_revenue"] >= 0


def test_nightly_refresh_counts(spark, tmp_path):
    obj = builders.income_object("A", 2024, 1, 10)
    replies = [(1, "income-statement", "A", "Q1", T0, 200, json.dumps([obj, obj])),
               (2, "income-statement", "A", "Q2", T0, 404, None),
               (3, "cash-flow-statement", "A", "Q1", T0, 200, "[]")]
    messages = [("fin.income", 0, 0, "A", json.dumps(obj), T0), ("fin.balance", 0, 0, "A", "{bad", T0)]
    companies = [("A", "A Corp", None, None, None, None, T0)]
    folder = builders.write_tables(spark, str(tmp_path), messages=messages, replies=replies, companies=companies)
    got = {r["kind"]: r for r in jobs.nightly_refresh_job(spark, folder).collect()}
    inc = got["income-statement"]
    assert (inc["replies_accepted"], inc["replies_rejected"], inc["messages_published"], inc["rows_decoded"]) == (1, 1, 2, 3)
    cash = got["cash-flow-statement"]
    assert (cash["replies_accepted"], cash["replies_rejected"], cash["messages_published"], cash["rows_decoded"]) == (0, 1, 0, 0)
    assert got["balance-sheet-statement"]["rows_decoded"] == 1


def test_annual_report_job_writes_sorted_csv(spark, tmp_path):
    msgs = [("fin.income", 0, i, s, json.dumps(builders.income_object(s, y, 1, 1e9)), T0)
            for i, (s, y) in enumerate([("B", 2023), ("A", 2023), ("A", 2024)])]
    profiles = [("A", 1, T0, 200, None, '[{"marketCap": 10, "price": 1.5}]')]
    folder = builders.write_tables(spark, str(tmp_path / "in"), messages=msgs, profiles=profiles)
    out = str(tmp_path / "report")
    rows = jobs.annual_market_report_job(spark, folder, report_dir=out).collect()
    assert [(r["symbol"], r["fiscalyear"]) for r in rows] == [("A", 2024), ("A", 2023), ("B", 2023)]
    lines = spark.read.text(out).collect()
    assert [r["value"] for r in lines] == [
        "symbol,fiscalyear,Total_Revenue_Billions_USD,Total_NetIncome_Billions_USD,current_market_cap,current_price",
        "A,2024,1.0,0.2,10,1.5", "A,2023,1.0,0.2,10,1.5", "B,2023,1.0,0.2,null,null"]


def test_prompt_context_holds_last_quarters_consensus_and_profile(spark, tmp_path):
    msgs = builders.planted_messages(n_symbols=2, n_quarters=6)
    # Made-up estimates for the quarter after T000's last one (2021 Q3): analyst a revises.
    est = [(1, "T000", "2021", "q3", "a", 100, 1.0, 10, T0), (2, "T000", "2021", "Q3 ", "a", 300, 3.0, 30,
                                                                datetime(2026, 2, 1, tzinfo=timezone.utc)),
           (3, "T000", "2021", "Q3", "b", 500, None, 50, T0), (4, "T000", "2021", "Q2", "b", 9, 9.0, 9, T0)]
    profiles = [("T000", 1, T0, 200, None, '[{"marketCap": 7, "price": 2.5}]')]
    folder = builders.write_tables(spark, str(tmp_path), messages=msgs, estimates=est, profiles=profiles)
    rows = {r["symbol"]: r for r in publishing.prompt_context(spark, folder).collect()}
    t0 = rows["T000"]
    assert t0["quarters"] == [8082, 8083, 8084, 8085]
    ctx = json.loads(t0["context"])
    assert [q["qidx"] for q in ctx["history"]] == t0["quarters"]
    assert ctx["analyst_consensus"]["revenue_estimate"] == 400.0
    assert ctx["analyst_consensus"]["eps_estimate"] == 3.0
    assert ctx["market_profile"] == {"current_market_cap": "7", "current_price": 2.5}
    assert json.loads(rows["T001"]["context"])["market_profile"] is None
