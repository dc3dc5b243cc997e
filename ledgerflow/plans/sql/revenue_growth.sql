-- Quarter-on-quarter and year-on-year revenue growth; the prior quarter must exist exactly.
SELECT c.symbol, c.qidx, c.revenue,
       CASE WHEN p1.revenue <> 0 THEN CAST(c.revenue - p1.revenue AS DOUBLE) / abs(p1.revenue) END AS revenue_qoq,
       CASE WHEN p4.revenue <> 0 THEN CAST(c.revenue - p4.revenue AS DOUBLE) / abs(p4.revenue) END AS revenue_yoy
FROM ({master_table}) c
LEFT JOIN ({master_table}) p1 ON p1.symbol = c.symbol AND p1.qidx = c.qidx - 1
LEFT JOIN ({master_table}) p4 ON p4.symbol = c.symbol AND p4.qidx = c.qidx - 4
