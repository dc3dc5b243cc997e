-- Every company x period x statement kind with its request path.
SELECT k.kind, c.symbol, p.period,
       '/stable/' || k.kind || '?symbol=' || url_encode(c.symbol) || '&period=' || p.period AS path
FROM companies c
CROSS JOIN (VALUES ('income-statement'), ('balance-sheet-statement'), ('cash-flow-statement')) k(kind)
CROSS JOIN (VALUES ('Q1'), ('Q2'), ('Q3'), ('Q4')) p(period)
