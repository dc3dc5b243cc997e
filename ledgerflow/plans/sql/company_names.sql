-- Each statement object of an accepted reply with the requested symbol's company name.
WITH ok AS (SELECT reply_id, symbol, n_objects FROM ({validate_replies}) v WHERE reason = 'ok')
SELECT ok.reply_id, CAST(o.ordinal AS INTEGER) AS ordinal, ok.symbol AS requested_symbol,
       coalesce(c.companyName, 'Unknown') AS companyName
FROM ok CROSS JOIN LATERAL (SELECT unnest(range(ok.n_objects)) AS ordinal) o
LEFT JOIN companies c ON c.symbol = ok.symbol
