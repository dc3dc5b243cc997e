-- Close-to-close returns and their trailing 20-day sample deviation.
WITH c AS ({daily_closes}), r AS (
  SELECT symbol, trade_date,
         close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS daily_return
  FROM c
)
SELECT symbol, trade_date, daily_return,
       CASE WHEN count(daily_return) OVER w >= 2 THEN stddev_samp(daily_return) OVER w END AS volatility,
       CAST(count(daily_return) OVER w AS INTEGER) AS n_returns
FROM r
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
