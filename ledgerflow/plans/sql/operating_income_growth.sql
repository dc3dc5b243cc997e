-- Quarter-on-quarter and year-on-year operating income growth over the absolute prior value.
SELECT c.symbol, c.qidx,
       CASE WHEN p1.operatingIncome <> 0 THEN CAST(c.operatingIncome - p1.operatingIncome AS DOUBLE) / abs(p1.operatingIncome) END AS op_income_qoq,
       CASE WHEN p4.operatingIncome <> 0 THEN CAST(c.operatingIncome - p4.operatingIncome AS DOUBLE) / abs(p4.operatingIncome) END AS op_income_yoy
FROM ({master_table}) c
LEFT JOIN ({master_table}) p1 ON p1.symbol = c.symbol AND p1.qidx = c.qidx - 1
LEFT JOIN ({master_table}) p4 ON p4.symbol = c.symbol AND p4.qidx = c.qidx - 4
