-- Sample deviation of quarter-on-quarter revenue growth over the last four quarter indexes.
SELECT symbol, qidx,
       CASE WHEN count(revenue_qoq) OVER w >= 2 THEN stddev_samp(revenue_qoq) OVER w END AS revenue_volatility,
       CAST(count(revenue_qoq) OVER w AS INTEGER) AS n_obs
FROM ({revenue_growth}) g
WINDOW w AS (PARTITION BY symbol ORDER BY qidx RANGE BETWEEN 3 PRECEDING AND CURRENT ROW)
