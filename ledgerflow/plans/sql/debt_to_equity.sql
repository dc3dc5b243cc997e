-- Total debt over stockholders' equity; null when either is null or equity is 0.
SELECT symbol, qidx,
       CASE WHEN totalStockholdersEquity <> 0 THEN CAST(totalDebt AS DOUBLE) / totalStockholdersEquity END AS debt_to_equity
FROM ({master_table}) m
