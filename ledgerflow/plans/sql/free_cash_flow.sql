-- Reported free cash flow, else operating cash flow less absolute capital expenditure.
SELECT symbol, qidx, coalesce(freeCashFlow, operatingCashFlow - abs(capitalExpenditure)) AS free_cash_flow,
       freeCashFlow IS NOT NULL AS is_reported
FROM ({master_table}) m
