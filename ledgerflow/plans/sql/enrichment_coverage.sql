-- Per looked-up symbol: 1 when a market cap (or a price) was found, else 0.
SELECT symbol, CAST(count(current_market_cap) AS BIGINT) AS mc_success,
       CAST(count(current_price) AS BIGINT) AS price_success
FROM ({market_profile_lookup}) p
GROUP BY symbol
