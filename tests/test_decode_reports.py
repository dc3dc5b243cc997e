"""Decoding, annual summary, profiles and formatting on rows built here (all made up)."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import decode, filings, reports
from tests import builders

UTC = timezone.utc
T0 = datetime(2026, 1, 1, tzinfo=UTC)


def msgs(spark, rows):
    data = [(t, 0, i, k, v, T0) for i, (t, k, v) in enumerate(rows)]
    return spark.createDataFrame(data, builders.MESSAGE_DDL)


def test_decode_is_strict_about_json_types(spark):
    good = builders.income_object("AAA", 2024, 1, 1e9)
    odd = dict(good, revenue="12", grossProfit=1.5, eps="NaN", fiscalYear=2024, link="x")
    del odd["cik"]
    m = msgs(spark, [("fin.income", "AAA", json.dumps(good)), ("fin.income", "AAA", json.dumps(odd)),
                     ("fin.income", "AAA", "{bad"), ("fin.income", "AAA", "[1, 2]"),
                     ("fin.balance", "AAA", json.dumps(good))])
    rows = {r["koffset"]: r for r in decode.decode_income(m).collect()}
    assert len(rows) == 4
    assert rows[0]["revenue"] == 1_000_000_000 and rows[0]["fiscalYear"] == "2024"
    r = rows[1]
    assert r["revenue"] is None and r["grossProfit"] is None and r["eps"] is None
    assert r["fiscalYear"] is None and r["cik"] is None and r["symbol"] == "AAA"
    assert all(rows[2][c] is None for c in schemas.field_names(schemas.INCOME))
    assert all(rows[3][c] is None for c in schemas.field_names(schemas.INCOME))


def test_cash_flow_accepts_both_filing_date_spellings(spark):
    a = builders.cash_object("AAA", 2024, 1, 10, -2, None, "fillingDate")
    b = builders.cash_object("AAA", 2024, 2, 10, -2, 8, "filingDate")
    rows = decode.decode_cash_flow(msgs(spark, [("fin.cashflow", "AAA", json.dumps(a)),
                                               ("fin.cashflow", "AAA", json.dumps(b))])).collect()
    assert sorted(r["fillingDate"] for r in rows) == ["2024-03-28", "2024-06-28"]


def test_encode_then_decode_round_trips(spark):
    obj = builders.income_object("AAA", 2024, 1, 123456789, netIncome=None)
    m = msgs(spark, [("fin.income", "AAA", json.dumps(obj))])
    dec = decode.decode_income(m)
    enc = decode.encode_rows(dec, schemas.INCOME)
    value = enc.first()["value"]
    assert "netIncome" not in json.loads(value)
    again = decode.decode_income(enc.withColumn("topic", F.lit("fin.income")))
    assert again.drop("kpartition", "koffset").collect() == dec.drop("kpartition", "koffset").collect()


def test_annual_summary_rounds_half_away_from_zero(spark):
    rows = [("fin.income", "A", json.dumps(builders.income_object("A", 2024, q, r)))
            for q, r in [(1, 100_000_000), (2, 45_000_000)]]
    rows += [("fin.income", "B", json.dumps(builders.income_object("B", 2024, 1, 2_675_000_000))),
             ("fin.income", "C", json.dumps(builders.income_object("C", 2024, 1, -2_675_000_000))),
             ("fin.income", "D", json.dumps(dict(builders.income_object("D", 2024, 1, 1), revenue=None)))]
    inc = decode.decode_income(msgs(spark, rows), keep=())
    got = {r["symbol"]: r for r in reports.annual_summary(inc).collect()}
    assert got["A"]["Total_Revenue_Billions_USD"] == 0.15 and got["A"]["fiscalyear"] == 2024
    assert got["B"]["Total_Revenue_Billions_USD"] == 2.68
    assert got["C"]["Total_Revenue_Billions_USD"] == -2.68
    assert got["D"]["Total_Revenue_Billions_USD"] is None


def test_profile_outcomes_follow_the_last_attempt(spark):
    body = lambda cap, price: json.dumps([{"symbol": "x", "marketCap": cap, "price": price}])
    rows = [(" ", 1, T0, 200, None, "[]"),
            ("A", 1, T0, None, "timeout", None), ("A", 2, T0, None, "reset", None),
            ("A", 3, T0, 200, None, body(1234567890123.9995, 10.5)),
            ("B", 1, T0, None, "x", None), ("B", 2, T0, 503, None, None), ("B", 3, T0, None, "x", None),
            ("C", 1, T0, 200, None, '[{"marketCap": 5000000000000, "price": null}]'),
            ("D", 1, T0, 200, None, '{"marketCap": 1}')]
    df = spark.createDataFrame(rows, "symbol string, attempt int, fetched_at timestamp, status int, error string, body string")
    got = {r["symbol"]: r for r in reports.profile_outcomes(df).collect()}
    assert got[" "]["attempts"] == 1 and got[" "]["current_market_cap"] is None
    assert got["A"]["attempts"] == 3 and got["A"]["current_market_cap"] == "1234567890123.9995"
    assert got["A"]["current_price"] == 10.5
    assert got["B"]["current_market_cap"] is None and got["B"]["attempts"] == 3
    assert got["C"]["current_market_cap"] == "5000000000000" and got["C"]["current_price"] is None
    assert got["D"]["current_market_cap"] is None


def test_report_preview_orders_and_numbers_rows(spark):
    report = spark.createDataFrame(
        [("B", 2023, 1.0, 1.0, None, None), ("A", 2022, 1.0, 1.0, "5", 1.0), ("A", 2024, 1.0, 1.0, "5", 1.0),
         (None, None, None, None, None, None), ("a", 2020, 1.0, 1.0, None, None)],
        "symbol string, fiscalyear int, Total_Revenue_Billions_USD double, Total_NetIncome_Billions_USD double, "
        "current_market_cap string, current_price double")
    got = [(r["position"], r["symbol"], r["fiscalyear"]) for r in reports.report_preview(report, 4).collect()]
    assert sorted(got) == [(1, None, None), (2, "A", 2024), (3, "A", 2022), (4, "B", 2023)]


@pytest.mark.parametrize("value,text", [(1e9, "$1.00B"), (-2.5e9, "$-2.50B"), (1.2345e12, "$1234.50B"),
                                        (999_999_999, "$1000.00M"), (999_999, "$999,999")])
def test_money_text(spark, value, text):
    from ledgerflow.functions.amounts import money_text
    assert spark.createDataFrame([(float(value),)], "x double").select(money_text("x")).first()[0] == text


def test_eps_text_rounds_the_stored_double(spark):
    from ledgerflow.functions.amounts import eps_text
    assert spark.createDataFrame([(2.675,)], "x double").select(eps_text("x")).first()[0] == "2.67"


def test_model_inputs_reports_basic_eps_and_latest_filing(spark):
    old = builders.income_object("A", 2024, 1, 100, eps=2.0, epsDiluted=1.9,
                                 acceptedDate="2024-04-01 08:00:00")
    new = dict(old, revenue=200, acceptedDate="2025-04-01 08:00:00")
    m = msgs(spark, [("fin.income", "A", json.dumps(new)), ("fin.income", "A", json.dumps(old)),
                     ("fin.income", "A", json.dumps(old))])
    inc = decode.decode_income(m, keep=("kpartition", "koffset", "published_at"))
    rows = filings.model_inputs(filings.latest_income_filings(inc)).collect()
    assert len(rows) == 1 and rows[0]["revenue"] == 200 and rows[0]["epsDiluted"] == 2.0


def test_conditions_on_decoded_fields_do_not_parse_messages_again(spark, capsys):
    log = spark.createDataFrame(builders.planted_messages(n_symbols=1, n_quarters=2), builders.MESSAGE_DDL)
    income = decode.decode_income(decode.repaired_log(log)).dropna(subset=filings.FILING_KEY)
    filings.drop_incomplete(filings.model_inputs(income)).explain()
    assert capsys.readouterr().out.count("parseJson") == 1
