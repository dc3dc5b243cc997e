-- Daily close per symbol: last trade by time (ties: greater tick id, then price); a redelivered
-- trade (same id and values) counts once, different trades of one id each for themselves.
WITH t AS (
  SELECT DISTINCT tick_id, symbol, ts, price, size, venue FROM price_ticks
  WHERE price IS NOT NULL AND price <> 0
), d AS (
  SELECT *, CAST(timezone('UTC', ts) AS DATE) AS trade_date,
         row_number() OVER (PARTITION BY symbol, CAST(timezone('UTC', ts) AS DATE) ORDER BY ts DESC, tick_id DESC, price DESC) AS rn
  FROM t
)
SELECT symbol, trade_date, max(CASE WHEN rn = 1 THEN price END) AS close,
       CAST(count(*) AS BIGINT) AS n_trades, CAST(coalesce(sum(size), 0) AS BIGINT) AS volume
FROM d GROUP BY 1, 2
