-- The annual summary left-joined to current market profiles on symbol.
SELECT a.symbol, a.fiscalyear, a.Total_Revenue_Billions_USD, a.Total_NetIncome_Billions_USD,
       p.current_market_cap, p.current_price
FROM ({annual_summary}) a LEFT JOIN ({market_profile_lookup}) p ON a.symbol = p.symbol
