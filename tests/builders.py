"""Small landed tables built by the tests themselves.

All companies, filings, replies and prices here are made up for the tests. The builder
writes Parquet datasets under a folder with the same names the jobs read, so every query
function can run on them unchanged.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from ledgerflow import schemas

UTC = timezone.utc


def income_object(symbol, year, q, revenue, **over):
    """A complete income statement object; amounts derive from revenue."""
    month = q * 3
    obj = {"date": f"{year}-{month:02d}-28", "symbol": symbol, "reportedCurrency": "USD",
           "cik": "0000000001", "filingDate": f"{year}-{month:02d}-28",
           "acceptedDate": f"{year}-{month:02d}-28 08:00:00", "fiscalYear": str(year),
           "period": f"Q{q}"}
    for i, name in enumerate(schemas.INCOME_LONGS_A):
        obj[name] = int(revenue) // (i + 2)
    obj["revenue"] = int(revenue)
    obj["grossProfit"] = int(revenue * 0.6)
    obj["operatingIncome"] = int(revenue * 0.3)
    obj["netIncome"] = int(revenue * 0.2)
    obj["eps"] = round(revenue * 0.2 / 1e9, 4)
    obj["epsDiluted"] = round(revenue * 0.2 / 1.05e9, 4)
    obj["weightedAverageShsOut"] = 1_000_000_000
    obj["weightedAverageShsOutDil"] = 1_050_000_000
    obj["companyName"] = f"{symbol} Corp"
    obj.update(over)
    return obj


def balance_object(symbol, year, q, assets, debt):
    obj = {"date": f"{year}-{q * 3:02d}-28", "symbol": symbol, "reportedCurrency": "USD",
           "cik": "0000000001", "filingDate": f"{year}-{q * 3:02d}-28",
           "acceptedDate": f"{year}-{q * 3:02d}-28 08:00:00", "fiscalYear": str(year), "period": f"Q{q}"}
    for i, name in enumerate(schemas.BALANCE_LONGS):
        obj[name] = assets // (i + 3)
    obj["totalAssets"] = assets
    obj["totalDebt"] = debt
    obj["totalStockholdersEquity"] = assets - debt
    return obj


def cash_object(symbol, year, q, ocf, capex, fcf, spelling="fillingDate"):
    obj = {"date": f"{year}-{q * 3:02d}-28", "symbol": symbol, "reportedCurrency": "USD",
           "cik": "0000000001", spelling: f"{year}-{q * 3:02d}-28",
           "acceptedDate": f"{year}-{q * 3:02d}-28 08:00:00", "fiscalYear": str(year), "period": f"Q{q}"}
    for i, name in enumerate(schemas.CASH_FLOW_LONGS):
        obj[name] = ocf // (i + 4)
    obj["operatingCashFlow"] = ocf
    obj["capitalExpenditure"] = capex
    obj["freeCashFlow"] = fcf
    return obj


def planted_messages(n_symbols=6, n_quarters=12, seed=7):
    """Income, balance and cash-flow messages for a planted panel.

    Revenue follows 0.9 x the previous quarter plus a per-symbol level and small noise, so a
    forecast can beat the training mean. Each filing is published twice (a republished copy).
    """
    rng = random.Random(seed)
    msgs = []
    offsets = {}
    t0 = datetime(2025, 1, 1, tzinfo=UTC)

    def add(topic, key, obj, when):
        part = hash(key) % 3 if key else 0
        off = offsets.get((topic, part), 0)
        offsets[(topic, part)] = off + 1
        msgs.append((topic, part, off, key, obj if isinstance(obj, str) else json.dumps(obj), when))

    for s in range(n_symbols):
        sym = f"T{s:03d}"
        level = 1e9 * (s + 1)
        rev = level * 5
        for k in range(n_quarters):
            year, q = 2020 + k // 4, k % 4 + 1
            rev = 0.9 * rev + level * 0.5 + rng.gauss(0, level * 0.01)
            when = t0 + timedelta(hours=k * 24 + s)
            inc = income_object(sym, year, q, rev)
            add("fin.income", sym, inc, when)
            add("fin.income", sym, inc, when + timedelta(days=1))
            add("fin.balance", sym, balance_object(sym, year, q, int(rev * 4), int(rev * (1 + s % 3))), when)
            add("fin.cashflow", sym, cash_object(sym, year, q, int(rev * 0.25), -int(rev * 0.05),
                                                 None if k % 5 == 0 else int(rev * 0.2),
                                                 "fillingDate" if k % 2 else "filingDate"), when)
    return msgs


MESSAGE_DDL = "topic string, kpartition int, koffset bigint, key string, value string, published_at timestamp"


def write_tables(spark, folder, messages=None, replies=None, companies=None, profiles=None,
                 ticks=None, estimates=None, model_replies=None):
    """Write the given row lists as Parquet datasets named like the landed tables."""
    specs = {
        "market_messages": (messages, MESSAGE_DDL),
        "statement_replies": (replies, "reply_id bigint, kind string, symbol string, period string, "
                                       "fetched_at timestamp, status int, body string"),
        "companies": (companies, "symbol string, companyName string, cik string, exchange string, "
                                 "sector string, currency string, updated_at timestamp"),
        "profile_replies": (profiles, "symbol string, attempt int, fetched_at timestamp, status int, "
                                      "error string, body string"),
        "price_ticks": (ticks, "tick_id bigint, symbol string, ts timestamp, price double, size bigint, "
                               "venue string, received_at timestamp"),
        "analyst_estimates": (estimates, "estimate_id bigint, symbol string, fiscalYear string, period string, "
                                         "analyst string, revenue_estimate bigint, eps_estimate double, "
                                         "net_income_estimate bigint, published_at timestamp"),
        "model_replies": (model_replies, "reply_id bigint, symbol string, requested_at timestamp, "
                                         "model string, reply string"),
    }
    for name, (rows, ddl) in specs.items():
        df = spark.createDataFrame(rows or [], ddl)
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
