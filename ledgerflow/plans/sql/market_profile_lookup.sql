-- Current market cap (plain decimal text) and price per symbol from the last lookup attempt
-- (ties: later fetch, then greater body text, then status).
WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY symbol) AS attempts,
         row_number() OVER (PARTITION BY symbol ORDER BY attempt DESC, fetched_at DESC, body DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM profile_replies
), last AS (
  SELECT symbol, attempts, CASE WHEN json_valid(body) THEN body END AS body,
         trim(symbol) <> '' AND status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
           AND json_type(body, '$[0]') = 'OBJECT' AS ok
  FROM ranked WHERE rn = 1
), vals AS (
  SELECT symbol, attempts,
         CASE WHEN ok AND json_type(body, '$[0].marketCap') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(CAST(json_extract_string(body, '$[0].marketCap') AS DECIMAL(38,8)) AS VARCHAR) END AS cap,
         CASE WHEN ok AND json_type(body, '$[0].price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(body, '$[0].price') AS DOUBLE) END AS current_price
  FROM last
)
SELECT symbol, CAST(attempts AS INTEGER) AS attempts,
       CASE WHEN cap LIKE '%.%' THEN regexp_replace(regexp_replace(cap, '0+$', ''), '\.$', '') ELSE cap END AS current_market_cap,
       current_price
FROM vals
