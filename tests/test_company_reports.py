"""Company reports over a small set of filings, prices and estimates made up for the tests."""

import json
from datetime import date, datetime

import pytest

from ledgerflow.plans import  jobs
from tests import builders

NOON = datetime(2025, 6, 1, 12)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    quarters = [builders.income_object("A", 2025, q, 1000 * q, eps=0.1 * q, netIncome=10 * q) for q in (1, 2, 3, 4)]
    restated = dict(quarters[0], revenue=1100, acceptedDate="2026-01-05 08:00:00")
    wrapped = json.dumps(quarters[0]).replace('"eps": 0.1,', '"eps":np.float64(0.1),')
    assert "np.float64" in wrapped
    balance = dict(builders.balance_object("A", 2025, 4, 900, 100), totalLiabilities=500, totalEquity=399, cashAndCashEquivalents=70)
    cash = dict(builders.cash_object("A", 2025, 4, 50, -20, 30), netIncome=45, cashAtEndOfPeriod=None)
    values = [("fin.income", v if isinstance(v, str) else json.dumps(v)) for v in (wrapped, restated, *quarters[1:], quarters[3])]
    values += [("fin.balance", json.dumps(balance)), ("fin.cashflow", json.dumps(cash))]
    messages = [(topic, 0, i, "A", v, NOON) for i, (topic, v) in enumerate(values)] + [("fin.income", 1, 0, None, "{broken", NOON)]
    replies = [(1, "income-statement", "A", "Q1", NOON, 200, "[{}]"), (2, "income-statement", "C", "Q1", NOON, 500, None)]
    ticks = [(i, s, datetime(2025, 3, d, 15), p, 1, "X", datetime(2025, 3, d, 15))
             for i, (s, d, p) in enumerate([("A", 27, 10.0), ("A", 28, 50.0), ("A", 31, 11.0), ("B", 27, 20.0), ("B", 31, 20.0), ("C", 31, 5.0)])]
    before, after = datetime(2025, 3, 1), datetime(2025, 3, 28, 8)
    estimates = [(1, " A", "2025", "Q1", "x", 1, 9.0, 1, datetime(2025, 2, 1)), (2, "A", "2025", "Q1", "x", 900, 0.1, None, before),
                 (3, "A", "2025", "q1", "y", 700, 0.3, None, before), (4, "A", "2025", "Q1", "y", 1, 9.0, 1, after)]
    profiles = [("A", 1, NOON, 200, None, '[{"marketCap": 20000, "price": 5.0}]')]
    companies = [("A", "A Corp", None, None, None, None, NOON), ("B", "B Corp", None, None, None, None, NOON)]
    return builders.write_tables(spark, str(tmp_path_factory.mktemp("reports")), messages=messages, replies=replies,
                                 ticks=ticks, estimates=estimates, profiles=profiles, companies=companies)


def test_nightly_refresh_counts_the_rows_it_wrote(spark, folder):
    rows = {r.kind: r for r in jobs.nightly_refresh_job(spark, folder).collect()}
    assert rows["income-statement"].rows_decoded == 7 + rows["income-statement"].messages_published
