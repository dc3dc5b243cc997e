-- Every quarterly feature per master row, joined from the single-feature statements.
SELECT g.symbol, g.qidx, g.revenue_qoq, g.revenue_yoy, e.eps_abs_change, e.eps_rel_change, n.net_margin,
       d.debt_to_equity, f.free_cash_flow, o.op_income_qoq, o.op_income_yoy, v.revenue_volatility, r.revenue_avg_n
FROM ({revenue_growth}) g
JOIN ({eps_change}) e USING (symbol, qidx)
JOIN ({net_margin}) n USING (symbol, qidx)
JOIN ({debt_to_equity}) d USING (symbol, qidx)
JOIN ({free_cash_flow}) f USING (symbol, qidx)
JOIN ({operating_income_growth}) o USING (symbol, qidx)
JOIN ({volatility}) v USING (symbol, qidx)
JOIN ({rolling_averages}) r USING (symbol, qidx)
