-- Annual revenue and net income in billions per symbol and fiscal year, over every decoded
-- fin.income message (copies and restatements included). Strict JSON typing as in decoding.
WITH m AS (
  SELECT CASE WHEN json_valid(value) THEN value END AS value, json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT' AS ok
  FROM market_messages WHERE topic = 'fin.income'
), inc AS (
  SELECT
    CASE WHEN ok AND json_type(value, '$.symbol') = 'VARCHAR' THEN json_extract_string(value, '$.symbol') END AS symbol,
    CASE WHEN ok AND json_type(value, '$.fiscalYear') = 'VARCHAR' THEN json_extract_string(value, '$.fiscalYear') END AS fy,
    CASE WHEN ok AND json_type(value, '$.revenue') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.revenue') AS BIGINT) END AS revenue,
    CASE WHEN ok AND json_type(value, '$.netIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.netIncome') AS BIGINT) END AS net_income
  FROM m
)
SELECT symbol,
       CASE WHEN regexp_full_match(trim(fy), '[+-]?[0-9]+') THEN TRY_CAST(trim(fy) AS INTEGER) END AS fiscalyear,
       CAST(round(CAST(sum(revenue) AS DECIMAL(38,0)), -7) AS DOUBLE) / 1e9 AS Total_Revenue_Billions_USD,
       CAST(round(CAST(sum(net_income) AS DECIMAL(38,0)), -7) AS DOUBLE) / 1e9 AS Total_NetIncome_Billions_USD
FROM inc
GROUP BY 1, 2
