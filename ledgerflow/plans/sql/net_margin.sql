-- Net income over revenue; null when revenue is null or 0.
SELECT symbol, qidx, CASE WHEN revenue <> 0 THEN CAST(netIncome AS DOUBLE) / revenue END AS net_margin
FROM ({master_table}) m
