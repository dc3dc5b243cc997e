"""Rules that only odd rows put to the test: ties, padding, tiny fractions and absurd years."""

import json

from pyspark.sql import functions as F

from ledgerflow.operators import prices, reports, warehouse
from ledgerflow.plans import publishing
from ledgerflow.sources import files


def test_trades_that_share_an_id_and_a_time(spark):
    ticks = spark.createDataFrame([(1, "A", p, s, "X") for p, s in ((10.0, 1), (12.0, 2), (11.0, None), (12.0, 2))],
                                  "tick_id long, symbol string, price double, size long, venue string").withColumn("ts", F.expr("timestamp'2026-01-05 15:00:00'"))
    row = prices.daily_closes(ticks).first()
    assert (row.close, row.n_trades, row.volume) == (12.0, 3, 3)


def test_greatest_status_decides_the_last_tie(spark):
    body = '[{"marketCap": 7, "price": 1.5}]'
    rows = [("A", 1, 500, body), ("A", 1, 200, body), ("B", 1, None, body), ("B", 1, 200, body)]
    for order in (rows, rows[::-1]):
        replies = spark.createDataFrame(order, "symbol string, attempt int, status int, body string").withColumn("fetched_at", F.expr("timestamp'2026-01-05'"))
        assert {r.symbol: r.current_market_cap for r in reports.profile_outcomes(replies.coalesce(1)).collect()} == {"A": None, "B": "7"}


def test_reports_keep_padding(spark, tmp_path):
    files.write_report(spark.createDataFrame([(" A ", None, "")], "a string, b string, c string"), str(tmp_path / "r"))
    assert [r.line_text for r in files.report_lines(spark, str(tmp_path / "r")).collect()] == [" A ,null,"]


def test_any_fraction_fails_a_whole_number(spark):
    given = ["5.0000000000000000001", "5.000", " 1,234.0 ", "0.5", "-7", "9223372036854775808"]
    values = [json.dumps({"revenue": v}) for v in given] + ['{"revenue": 5.0000000000000000001}', '{"revenue": 5.0}', '{"revenue": 1.5e3}']
    rows = spark.createDataFrame([("fin.income", 0, k, v) for k, v in enumerate(values)], "topic string, kpartition int, koffset long, value string").withColumn("published_at", F.expr("timestamp'2026-01-05'"))
    found = warehouse.cleaned_statements(rows, "income").orderBy("koffset").collect()
    assert [(r.revenue, r.n_failed) for r in found] == [(None, 1), (5, 0), (1234, 0), (None, 1), (-7, 0), (None, 1), (None, 1), (5, 0), (1500, 0)]


def test_gaps_are_filled_in_bounded_steps(spark):
    master = spark.createDataFrame([("A", 8000, 5), ("A", 8003, None), ("A", 8005, 7), ("B", 1, None), ("C", 8000, 1), ("C", 4 * 5_000_000 + 3, 2)], "symbol string, qidx int, revenue long")
    filled = warehouse.fill_missing_quarters(master)
    rows = filled.where("symbol <> 'C'").orderBy("symbol", "qidx").collect()
    assert [(r.qidx, r.fiscal_year, r.quarter, r.is_missing, r.revenue, r.revenue_carried) for r in rows] == [
        (8000, 2000, 1, False, 5, 5), (8001, 2000, 2, True, None, 5), (8002, 2000, 3, True, None, 5), (8003, 2000, 4, False, None, 5),
        (8004, 2001, 1, True, None, 5), (8005, 2001, 2, False, 7, 7), (1, 0, 2, False, None, None)]
    far = filled.where("symbol = 'C'").agg(F.count(F.lit(1)), F.min("qidx"), F.max("qidx"), F.sum(F.col("is_missing").cast("int"))).first()
    assert tuple(far) == (20_000_003 - 8000 + 1, 8000, 20_000_003, 20_000_003 - 8000 - 1)


def test_annual_objects_without_year_or_period_count(spark):
    body = json.dumps([{"date": "2025-12-31", "fiscalYear": "2025", "period": "FY", "revenue": 3}, {"date": "2025-12-31", "fiscalYear": "2025", "period": "FY", "revenue": 4},
                       {"date": "2024-12-31", "revenue": 2}, {"date": "2023-12-31", "symbol": "OTHER", "revenue": 1}])
    rows = [(1, "income-statement", "A", None, 200, body), (2, "income-statement", "A", "Q1", 200, body), (3, "income-statement", "B", None, 500, body), (4, "income-statement", "B", None, 200, "[]")]
    replies = spark.createDataFrame(rows, "reply_id long, kind string, symbol string, period string, status int, body string").withColumn("fetched_at", F.expr("timestamp'2026-01-05'"))
    found = publishing.annual_income_rows(replies).collect()
    assert sorted((r.symbol, r.date, r.revenue) for r in found) == [("A", "2023-12-31", 1), ("A", "2024-12-31", 2), ("A", "2025-12-31", 3), ("A", "2025-12-31", 4)]
