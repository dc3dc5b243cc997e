-- One row per (symbol, quarter index) from the latest filing of each statement kind, with
-- presence flags; amounts read from JSON numbers or cleaned text.
WITH l AS ({latest_filings}),
v AS (
  SELECT l.topic, l.symbol, l.qidx,
         CASE WHEN json_valid(m.value) THEN m.value END AS v
  FROM l JOIN market_messages m USING (topic, kpartition, koffset)
), a AS (
  SELECT topic, symbol, qidx,
         CASE WHEN topic = 'fin.income' THEN CASE WHEN (CASE WHEN json_type(v, '$.revenue') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.revenue') AS DECIMAL(38,10)) WHEN json_type(v, '$.revenue') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.revenue') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.revenue') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.revenue')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.revenue')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.revenue') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.revenue') AS DECIMAL(38,10)) WHEN json_type(v, '$.revenue') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.revenue') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.revenue') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.revenue')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.revenue')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.revenue') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.revenue') AS DECIMAL(38,10)) WHEN json_type(v, '$.revenue') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.revenue') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.revenue') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.revenue')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.revenue')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END END AS revenue,
         CASE WHEN topic = 'fin.income' THEN CASE WHEN (CASE WHEN json_type(v, '$.operatingIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.operatingIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.operatingIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.operatingIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.operatingIncome')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.operatingIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.operatingIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.operatingIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.operatingIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.operatingIncome')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.operatingIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.operatingIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.operatingIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.operatingIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.operatingIncome')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END END AS operatingIncome,
         CASE WHEN topic = 'fin.income' THEN CASE WHEN (CASE WHEN json_type(v, '$.netIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netIncome')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.netIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netIncome')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.netIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netIncome')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END END AS netIncome,
         CASE WHEN topic = 'fin.income' THEN coalesce(CASE WHEN json_type(v, '$.eps') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.eps') AS DOUBLE) END, CASE WHEN json_type(v, '$.eps') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.eps')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(TRY_CAST(replace(trim(json_extract_string(v, '$.eps')), ',', '') AS DECIMAL(38,10)) AS DOUBLE) END) END AS eps,
         CASE WHEN topic = 'fin.balance' THEN CASE WHEN (CASE WHEN json_type(v, '$.totalDebt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.totalDebt') AS DECIMAL(38,10)) WHEN json_type(v, '$.totalDebt') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.totalDebt') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.totalDebt') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.totalDebt')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.totalDebt')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.totalDebt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.totalDebt') AS DECIMAL(38,10)) WHEN json_type(v, '$.totalDebt') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.totalDebt') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.totalDebt') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.totalDebt')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.totalDebt')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.totalDebt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.totalDebt') AS DECIMAL(38,10)) WHEN json_type(v, '$.totalDebt') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.totalDebt') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.totalDebt') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.totalDebt')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.totalDebt')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END END AS totalDebt,
         CASE WHEN topic = 'fin.balance' THEN CASE WHEN (CASE WHEN json_type(v, '$.totalStockholdersEquity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.totalStockholdersEquity') AS DECIMAL(38,10)) WHEN json_type(v, '$.totalStockholdersEquity') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.totalStockholdersEquity') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.totalStockholdersEquity') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.totalStockholdersEquity')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.totalStockholdersEquity')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.totalStockholdersEquity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.totalStockholdersEquity') AS DECIMAL(38,10)) WHEN json_type(v, '$.totalStockholdersEquity') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.totalStockholdersEquity') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.totalStockholdersEquity') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.totalStockholdersEquity')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.totalStockholdersEquity')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.totalStockholdersEquity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.totalStockholdersEquity') AS DECIMAL(38,10)) WHEN json_type(v, '$.totalStockholdersEquity') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.totalStockholdersEquity') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.totalStockholdersEquity') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.totalStockholdersEquity')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.totalStockholdersEquity')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END END AS totalStockholdersEquity,
         CASE WHEN topic = 'fin.cashflow' THEN CASE WHEN (CASE WHEN json_type(v, '$.operatingCashFlow') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.operatingCashFlow') AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingCashFlow') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.operatingCashFlow') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingCashFlow') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.operatingCashFlow')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.operatingCashFlow')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.operatingCashFlow') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.operatingCashFlow') AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingCashFlow') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.operatingCashFlow') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingCashFlow') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.operatingCashFlow')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.operatingCashFlow')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.operatingCashFlow') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.operatingCashFlow') AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingCashFlow') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.operatingCashFlow') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingCashFlow') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.operatingCashFlow')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.operatingCashFlow')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END END AS operatingCashFlow,
         CASE WHEN topic = 'fin.cashflow' THEN CASE WHEN (CASE WHEN json_type(v, '$.capitalExpenditure') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.capitalExpenditure') AS DECIMAL(38,10)) WHEN json_type(v, '$.capitalExpenditure') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.capitalExpenditure') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.capitalExpenditure') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.capitalExpenditure')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.capitalExpenditure')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.capitalExpenditure') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.capitalExpenditure') AS DECIMAL(38,10)) WHEN json_type(v, '$.capitalExpenditure') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.capitalExpenditure') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.capitalExpenditure') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.capitalExpenditure')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.capitalExpenditure')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.capitalExpenditure') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.capitalExpenditure') AS DECIMAL(38,10)) WHEN json_type(v, '$.capitalExpenditure') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.capitalExpenditure') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.capitalExpenditure') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.capitalExpenditure')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.capitalExpenditure')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END END AS capitalExpenditure,
         CASE WHEN topic = 'fin.cashflow' THEN CASE WHEN (CASE WHEN json_type(v, '$.freeCashFlow') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.freeCashFlow') AS DECIMAL(38,10)) WHEN json_type(v, '$.freeCashFlow') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.freeCashFlow') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.freeCashFlow') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.freeCashFlow')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.freeCashFlow')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.freeCashFlow') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.freeCashFlow') AS DECIMAL(38,10)) WHEN json_type(v, '$.freeCashFlow') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.freeCashFlow') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.freeCashFlow') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.freeCashFlow')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.freeCashFlow')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.freeCashFlow') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.freeCashFlow') AS DECIMAL(38,10)) WHEN json_type(v, '$.freeCashFlow') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.freeCashFlow') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.freeCashFlow') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.freeCashFlow')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.freeCashFlow')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END END AS freeCashFlow,
         CASE WHEN topic = 'fin.cashflow' THEN CASE WHEN (CASE WHEN json_type(v, '$.netIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netIncome')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.netIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netIncome')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.netIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netIncome')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END END AS cf_netIncome
  FROM v
)
SELECT symbol, CAST(qidx AS INTEGER) AS qidx, CAST(floor(qidx / 4) AS INTEGER) AS fiscal_year,
       CAST(qidx % 4 + 1 AS INTEGER) AS quarter,
       bool_or(topic = 'fin.income') AS has_income, bool_or(topic = 'fin.balance') AS has_balance,
       bool_or(topic = 'fin.cashflow') AS has_cash,
       max(revenue) AS revenue,
       max(operatingIncome) AS operatingIncome,
       max(netIncome) AS netIncome,
       max(eps) AS eps,
       max(totalDebt) AS totalDebt,
       max(totalStockholdersEquity) AS totalStockholdersEquity,
       max(operatingCashFlow) AS operatingCashFlow,
       max(capitalExpenditure) AS capitalExpenditure,
       max(freeCashFlow) AS freeCashFlow,
       max(cf_netIncome) AS cf_netIncome
FROM a GROUP BY symbol, qidx
