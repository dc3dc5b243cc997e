-- Absolute and relative EPS change from the quarter exactly one before.
SELECT c.symbol, c.qidx, c.eps, c.eps - p.eps AS eps_abs_change,
       CASE WHEN p.eps <> 0 THEN (c.eps - p.eps) / abs(p.eps) END AS eps_rel_change
FROM ({master_table}) c LEFT JOIN ({master_table}) p ON p.symbol = c.symbol AND p.qidx = c.qidx - 1
