-- Trailing four-quarter means by quarter index (gaps shrink the window) and observations.
SELECT symbol, qidx,
       avg(revenue) OVER w AS revenue_avg_n, avg(netIncome) OVER w AS netIncome_avg_n, avg(eps) OVER w AS eps_avg_n,
       CAST(count(revenue) OVER w AS INTEGER) AS n_obs
FROM ({master_table}) m
WINDOW w AS (PARTITION BY symbol ORDER BY qidx RANGE BETWEEN 3 PRECEDING AND CURRENT ROW)
