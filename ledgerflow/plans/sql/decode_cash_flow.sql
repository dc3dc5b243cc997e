-- Every fin.cashflow message decoded into the 39-column cash-flow schema with strict JSON
-- typing; fillingDate falls back to filingDate when the first key is absent.
WITH m AS (
  SELECT kpartition, koffset, CASE WHEN json_valid(value) THEN value END AS value, json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT' AS ok
  FROM market_messages WHERE topic = 'fin.cashflow'
)
SELECT kpartition, koffset,
  CASE WHEN ok AND json_type(value, '$.date') = 'VARCHAR' THEN json_extract_string(value, '$.date') END AS date,
  CASE WHEN ok AND json_type(value, '$.symbol') = 'VARCHAR' THEN json_extract_string(value, '$.symbol') END AS symbol,
  CASE WHEN ok AND json_type(value, '$.reportedCurrency') = 'VARCHAR' THEN json_extract_string(value, '$.reportedCurrency') END AS reportedCurrency,
  CASE WHEN ok AND json_type(value, '$.cik') = 'VARCHAR' THEN json_extract_string(value, '$.cik') END AS cik,
  CASE WHEN ok AND json_exists(value, '$.fillingDate') THEN CASE WHEN json_type(value, '$.fillingDate') = 'VARCHAR' THEN json_extract_string(value, '$.fillingDate') END WHEN ok AND json_type(value, '$.filingDate') = 'VARCHAR' THEN json_extract_string(value, '$.filingDate') END AS fillingDate,
  CASE WHEN ok AND json_type(value, '$.acceptedDate') = 'VARCHAR' THEN json_extract_string(value, '$.acceptedDate') END AS acceptedDate,
  CASE WHEN ok AND json_type(value, '$.fiscalYear') = 'VARCHAR' THEN json_extract_string(value, '$.fiscalYear') END AS fiscalYear,
  CASE WHEN ok AND json_type(value, '$.period') = 'VARCHAR' THEN json_extract_string(value, '$.period') END AS period,
  CASE WHEN ok AND json_type(value, '$.netIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.netIncome') AS BIGINT) END AS netIncome,
  CASE WHEN ok AND json_type(value, '$.depreciationAndAmortization') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.depreciationAndAmortization') AS BIGINT) END AS depreciationAndAmortization,
  CASE WHEN ok AND json_type(value, '$.deferredIncomeTax') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.deferredIncomeTax') AS BIGINT) END AS deferredIncomeTax,
  CASE WHEN ok AND json_type(value, '$.stockBasedCompensation') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.stockBasedCompensation') AS BIGINT) END AS stockBasedCompensation,
  CASE WHEN ok AND json_type(value, '$.changeInWorkingCapital') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.changeInWorkingCapital') AS BIGINT) END AS changeInWorkingCapital,
  CASE WHEN ok AND json_type(value, '$.accountsReceivables') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.accountsReceivables') AS BIGINT) END AS accountsReceivables,
  CASE WHEN ok AND json_type(value, '$.inventory') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.inventory') AS BIGINT) END AS inventory,
  CASE WHEN ok AND json_type(value, '$.accountsPayables') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.accountsPayables') AS BIGINT) END AS accountsPayables,
  CASE WHEN ok AND json_type(value, '$.otherWorkingCapital') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.otherWorkingCapital') AS BIGINT) END AS otherWorkingCapital,
  CASE WHEN ok AND json_type(value, '$.otherNonCashItems') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.otherNonCashItems') AS BIGINT) END AS otherNonCashItems,
  CASE WHEN ok AND json_type(value, '$.netCashProvidedByOperatingActivities') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.netCashProvidedByOperatingActivities') AS BIGINT) END AS netCashProvidedByOperatingActivities,
  CASE WHEN ok AND json_type(value, '$.investmentsInPropertyPlantAndEquipment') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.investmentsInPropertyPlantAndEquipment') AS BIGINT) END AS investmentsInPropertyPlantAndEquipment,
  CASE WHEN ok AND json_type(value, '$.acquisitionsNet') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.acquisitionsNet') AS BIGINT) END AS acquisitionsNet,
  CASE WHEN ok AND json_type(value, '$.purchasesOfInvestments') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.purchasesOfInvestments') AS BIGINT) END AS purchasesOfInvestments,
  CASE WHEN ok AND json_type(value, '$.salesMaturitiesOfInvestments') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.salesMaturitiesOfInvestments') AS BIGINT) END AS salesMaturitiesOfInvestments,
  CASE WHEN ok AND json_type(value, '$.otherInvestingActivites') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.otherInvestingActivites') AS BIGINT) END AS otherInvestingActivites,
  CASE WHEN ok AND json_type(value, '$.netCashUsedForInvestingActivites') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.netCashUsedForInvestingActivites') AS BIGINT) END AS netCashUsedForInvestingActivites,
  CASE WHEN ok AND json_type(value, '$.debtRepayment') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.debtRepayment') AS BIGINT) END AS debtRepayment,
  CASE WHEN ok AND json_type(value, '$.commonStockIssued') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.commonStockIssued') AS BIGINT) END AS commonStockIssued,
  CASE WHEN ok AND json_type(value, '$.commonStockRepurchased') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.commonStockRepurchased') AS BIGINT) END AS commonStockRepurchased,
  CASE WHEN ok AND json_type(value, '$.dividendsPaid') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.dividendsPaid') AS BIGINT) END AS dividendsPaid,
  CASE WHEN ok AND json_type(value, '$.otherFinancingActivites') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.otherFinancingActivites') AS BIGINT) END AS otherFinancingActivites,
  CASE WHEN ok AND json_type(value, '$.netCashUsedProvidedByFinancingActivities') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.netCashUsedProvidedByFinancingActivities') AS BIGINT) END AS netCashUsedProvidedByFinancingActivities,
  CASE WHEN ok AND json_type(value, '$.effectOfExchangeRateChangesOnCash') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.effectOfExchangeRateChangesOnCash') AS BIGINT) END AS effectOfExchangeRateChangesOnCash,
  CASE WHEN ok AND json_type(value, '$.netChangeInCash') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.netChangeInCash') AS BIGINT) END AS netChangeInCash,
  CASE WHEN ok AND json_type(value, '$.cashAtEndOfPeriod') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.cashAtEndOfPeriod') AS BIGINT) END AS cashAtEndOfPeriod,
  CASE WHEN ok AND json_type(value, '$.cashAtBeginningOfPeriod') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.cashAtBeginningOfPeriod') AS BIGINT) END AS cashAtBeginningOfPeriod,
  CASE WHEN ok AND json_type(value, '$.operatingCashFlow') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.operatingCashFlow') AS BIGINT) END AS operatingCashFlow,
  CASE WHEN ok AND json_type(value, '$.capitalExpenditure') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.capitalExpenditure') AS BIGINT) END AS capitalExpenditure,
  CASE WHEN ok AND json_type(value, '$.freeCashFlow') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.freeCashFlow') AS BIGINT) END AS freeCashFlow,
  CASE WHEN ok AND json_type(value, '$.companyName') = 'VARCHAR' THEN json_extract_string(value, '$.companyName') END AS companyName
FROM m
