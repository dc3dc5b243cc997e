-- Every quarter between a symbol's first and last, flagged when absent, revenue carried forward.
WITH m AS ({master_table}),
span AS (SELECT symbol, min(qidx) AS lo, max(qidx) AS hi FROM m GROUP BY symbol),
grid AS (SELECT symbol, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS qidx FROM span)
SELECT g.symbol, g.qidx, CAST(floor(g.qidx / 4) AS INTEGER) AS fiscal_year, CAST(g.qidx % 4 + 1 AS INTEGER) AS quarter,
       m.symbol IS NULL AS is_missing, m.revenue,
       last_value(m.revenue IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.qidx
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS revenue_carried
FROM grid g LEFT JOIN m ON m.symbol = g.symbol AND m.qidx = g.qidx
