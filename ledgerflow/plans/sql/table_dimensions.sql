-- Row and column counts of the decoded statement tables and the annual summary.
WITH t(topic, table_name, n_columns) AS (
  VALUES ('fin.income', 'income', 40), ('fin.balance', 'balance_sheet', 61), ('fin.cashflow', 'cash_flow', 39)
), s AS (
  SELECT t.table_name, CAST(count(m.topic) AS BIGINT) AS n_rows, t.n_columns
  FROM t LEFT JOIN market_messages m ON m.topic = t.topic GROUP BY t.table_name, t.n_columns
  UNION ALL
  SELECT 'annual_summary', CAST(count(*) AS BIGINT), 4 FROM ({annual_summary}) a
)
SELECT table_name, n_rows, CAST(n_columns AS INTEGER) AS n_columns, n_rows = 0 AS is_empty FROM s
