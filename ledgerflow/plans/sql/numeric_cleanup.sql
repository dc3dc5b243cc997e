-- Income amounts read from JSON numbers or from text (trimmed, thousands separators removed,
-- plain decimal; longs need a zero fraction), with the count of given values that failed.
WITH m AS (
  SELECT kpartition, koffset,
         CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
              THEN value END AS v
  FROM market_messages WHERE topic = 'fin.income'
), c AS (
  SELECT kpartition, koffset, v,
         CASE WHEN json_type(v, '$.symbol') = 'VARCHAR' THEN json_extract_string(v, '$.symbol') END AS symbol,
         CASE WHEN json_type(v, '$.fiscalYear') = 'VARCHAR' THEN json_extract_string(v, '$.fiscalYear') END AS fiscalYear,
         CASE WHEN json_type(v, '$.period') = 'VARCHAR' THEN json_extract_string(v, '$.period') END AS period,
         CASE WHEN (CASE WHEN json_type(v, '$.revenue') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.revenue') AS DECIMAL(38,10)) WHEN json_type(v, '$.revenue') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.revenue') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.revenue') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.revenue')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.revenue')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.revenue') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.revenue') AS DECIMAL(38,10)) WHEN json_type(v, '$.revenue') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.revenue') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.revenue') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.revenue')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.revenue')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.revenue') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.revenue') AS DECIMAL(38,10)) WHEN json_type(v, '$.revenue') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.revenue') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.revenue') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.revenue')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.revenue')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS revenue,
         CASE WHEN (CASE WHEN json_type(v, '$.costOfRevenue') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.costOfRevenue') AS DECIMAL(38,10)) WHEN json_type(v, '$.costOfRevenue') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.costOfRevenue') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.costOfRevenue') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.costOfRevenue')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.costOfRevenue')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.costOfRevenue') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.costOfRevenue') AS DECIMAL(38,10)) WHEN json_type(v, '$.costOfRevenue') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.costOfRevenue') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.costOfRevenue') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.costOfRevenue')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.costOfRevenue')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.costOfRevenue') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.costOfRevenue') AS DECIMAL(38,10)) WHEN json_type(v, '$.costOfRevenue') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.costOfRevenue') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.costOfRevenue') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.costOfRevenue')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.costOfRevenue')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS costOfRevenue,
         CASE WHEN (CASE WHEN json_type(v, '$.grossProfit') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.grossProfit') AS DECIMAL(38,10)) WHEN json_type(v, '$.grossProfit') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.grossProfit') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.grossProfit') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.grossProfit')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.grossProfit')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.grossProfit') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.grossProfit') AS DECIMAL(38,10)) WHEN json_type(v, '$.grossProfit') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.grossProfit') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.grossProfit') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.grossProfit')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.grossProfit')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.grossProfit') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.grossProfit') AS DECIMAL(38,10)) WHEN json_type(v, '$.grossProfit') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.grossProfit') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.grossProfit') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.grossProfit')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.grossProfit')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS grossProfit,
         CASE WHEN (CASE WHEN json_type(v, '$.researchAndDevelopmentExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.researchAndDevelopmentExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.researchAndDevelopmentExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.researchAndDevelopmentExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.researchAndDevelopmentExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.researchAndDevelopmentExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.researchAndDevelopmentExpenses')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.researchAndDevelopmentExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.researchAndDevelopmentExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.researchAndDevelopmentExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.researchAndDevelopmentExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.researchAndDevelopmentExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.researchAndDevelopmentExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.researchAndDevelopmentExpenses')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.researchAndDevelopmentExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.researchAndDevelopmentExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.researchAndDevelopmentExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.researchAndDevelopmentExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.researchAndDevelopmentExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.researchAndDevelopmentExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.researchAndDevelopmentExpenses')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS researchAndDevelopmentExpenses,
         CASE WHEN (CASE WHEN json_type(v, '$.generalAndAdministrativeExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.generalAndAdministrativeExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.generalAndAdministrativeExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.generalAndAdministrativeExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.generalAndAdministrativeExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.generalAndAdministrativeExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.generalAndAdministrativeExpenses')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.generalAndAdministrativeExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.generalAndAdministrativeExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.generalAndAdministrativeExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.generalAndAdministrativeExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.generalAndAdministrativeExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.generalAndAdministrativeExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.generalAndAdministrativeExpenses')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.generalAndAdministrativeExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.generalAndAdministrativeExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.generalAndAdministrativeExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.generalAndAdministrativeExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.generalAndAdministrativeExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.generalAndAdministrativeExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.generalAndAdministrativeExpenses')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS generalAndAdministrativeExpenses,
         CASE WHEN (CASE WHEN json_type(v, '$.sellingAndMarketingExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.sellingAndMarketingExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.sellingAndMarketingExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.sellingAndMarketingExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.sellingAndMarketingExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.sellingAndMarketingExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.sellingAndMarketingExpenses')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.sellingAndMarketingExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.sellingAndMarketingExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.sellingAndMarketingExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.sellingAndMarketingExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.sellingAndMarketingExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.sellingAndMarketingExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.sellingAndMarketingExpenses')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.sellingAndMarketingExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.sellingAndMarketingExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.sellingAndMarketingExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.sellingAndMarketingExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.sellingAndMarketingExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.sellingAndMarketingExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.sellingAndMarketingExpenses')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS sellingAndMarketingExpenses,
         CASE WHEN (CASE WHEN json_type(v, '$.sellingGeneralAndAdministrativeExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.sellingGeneralAndAdministrativeExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.sellingGeneralAndAdministrativeExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.sellingGeneralAndAdministrativeExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.sellingGeneralAndAdministrativeExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.sellingGeneralAndAdministrativeExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.sellingGeneralAndAdministrativeExpenses')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.sellingGeneralAndAdministrativeExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.sellingGeneralAndAdministrativeExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.sellingGeneralAndAdministrativeExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.sellingGeneralAndAdministrativeExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.sellingGeneralAndAdministrativeExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.sellingGeneralAndAdministrativeExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.sellingGeneralAndAdministrativeExpenses')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.sellingGeneralAndAdministrativeExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.sellingGeneralAndAdministrativeExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.sellingGeneralAndAdministrativeExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.sellingGeneralAndAdministrativeExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.sellingGeneralAndAdministrativeExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.sellingGeneralAndAdministrativeExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.sellingGeneralAndAdministrativeExpenses')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS sellingGeneralAndAdministrativeExpenses,
         CASE WHEN (CASE WHEN json_type(v, '$.otherExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.otherExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.otherExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.otherExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.otherExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.otherExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.otherExpenses')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.otherExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.otherExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.otherExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.otherExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.otherExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.otherExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.otherExpenses')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.otherExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.otherExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.otherExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.otherExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.otherExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.otherExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.otherExpenses')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS otherExpenses,
         CASE WHEN (CASE WHEN json_type(v, '$.operatingExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.operatingExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.operatingExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.operatingExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.operatingExpenses')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.operatingExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.operatingExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.operatingExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.operatingExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.operatingExpenses')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.operatingExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.operatingExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.operatingExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.operatingExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.operatingExpenses')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS operatingExpenses,
         CASE WHEN (CASE WHEN json_type(v, '$.costAndExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.costAndExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.costAndExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.costAndExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.costAndExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.costAndExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.costAndExpenses')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.costAndExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.costAndExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.costAndExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.costAndExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.costAndExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.costAndExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.costAndExpenses')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.costAndExpenses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.costAndExpenses') AS DECIMAL(38,10)) WHEN json_type(v, '$.costAndExpenses') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.costAndExpenses') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.costAndExpenses') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.costAndExpenses')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.costAndExpenses')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS costAndExpenses,
         CASE WHEN (CASE WHEN json_type(v, '$.netInterestIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netInterestIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.netInterestIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netInterestIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netInterestIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netInterestIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netInterestIncome')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.netInterestIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netInterestIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.netInterestIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netInterestIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netInterestIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netInterestIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netInterestIncome')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.netInterestIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netInterestIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.netInterestIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netInterestIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netInterestIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netInterestIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netInterestIncome')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS netInterestIncome,
         CASE WHEN (CASE WHEN json_type(v, '$.interestIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.interestIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.interestIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.interestIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.interestIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.interestIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.interestIncome')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.interestIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.interestIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.interestIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.interestIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.interestIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.interestIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.interestIncome')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.interestIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.interestIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.interestIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.interestIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.interestIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.interestIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.interestIncome')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS interestIncome,
         CASE WHEN (CASE WHEN json_type(v, '$.interestExpense') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.interestExpense') AS DECIMAL(38,10)) WHEN json_type(v, '$.interestExpense') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.interestExpense') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.interestExpense') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.interestExpense')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.interestExpense')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.interestExpense') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.interestExpense') AS DECIMAL(38,10)) WHEN json_type(v, '$.interestExpense') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.interestExpense') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.interestExpense') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.interestExpense')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.interestExpense')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.interestExpense') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.interestExpense') AS DECIMAL(38,10)) WHEN json_type(v, '$.interestExpense') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.interestExpense') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.interestExpense') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.interestExpense')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.interestExpense')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS interestExpense,
         CASE WHEN (CASE WHEN json_type(v, '$.depreciationAndAmortization') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.depreciationAndAmortization') AS DECIMAL(38,10)) WHEN json_type(v, '$.depreciationAndAmortization') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.depreciationAndAmortization') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.depreciationAndAmortization') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.depreciationAndAmortization')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.depreciationAndAmortization')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.depreciationAndAmortization') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.depreciationAndAmortization') AS DECIMAL(38,10)) WHEN json_type(v, '$.depreciationAndAmortization') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.depreciationAndAmortization') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.depreciationAndAmortization') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.depreciationAndAmortization')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.depreciationAndAmortization')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.depreciationAndAmortization') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.depreciationAndAmortization') AS DECIMAL(38,10)) WHEN json_type(v, '$.depreciationAndAmortization') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.depreciationAndAmortization') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.depreciationAndAmortization') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.depreciationAndAmortization')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.depreciationAndAmortization')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS depreciationAndAmortization,
         CASE WHEN (CASE WHEN json_type(v, '$.ebitda') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.ebitda') AS DECIMAL(38,10)) WHEN json_type(v, '$.ebitda') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.ebitda') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.ebitda') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.ebitda')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.ebitda')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.ebitda') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.ebitda') AS DECIMAL(38,10)) WHEN json_type(v, '$.ebitda') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.ebitda') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.ebitda') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.ebitda')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.ebitda')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.ebitda') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.ebitda') AS DECIMAL(38,10)) WHEN json_type(v, '$.ebitda') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.ebitda') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.ebitda') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.ebitda')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.ebitda')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS ebitda,
         CASE WHEN (CASE WHEN json_type(v, '$.ebit') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.ebit') AS DECIMAL(38,10)) WHEN json_type(v, '$.ebit') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.ebit') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.ebit') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.ebit')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.ebit')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.ebit') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.ebit') AS DECIMAL(38,10)) WHEN json_type(v, '$.ebit') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.ebit') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.ebit') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.ebit')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.ebit')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.ebit') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.ebit') AS DECIMAL(38,10)) WHEN json_type(v, '$.ebit') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.ebit') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.ebit') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.ebit')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.ebit')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS ebit,
         CASE WHEN (CASE WHEN json_type(v, '$.nonOperatingIncomeExcludingInterest') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.nonOperatingIncomeExcludingInterest') AS DECIMAL(38,10)) WHEN json_type(v, '$.nonOperatingIncomeExcludingInterest') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.nonOperatingIncomeExcludingInterest') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.nonOperatingIncomeExcludingInterest') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.nonOperatingIncomeExcludingInterest')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.nonOperatingIncomeExcludingInterest')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.nonOperatingIncomeExcludingInterest') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.nonOperatingIncomeExcludingInterest') AS DECIMAL(38,10)) WHEN json_type(v, '$.nonOperatingIncomeExcludingInterest') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.nonOperatingIncomeExcludingInterest') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.nonOperatingIncomeExcludingInterest') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.nonOperatingIncomeExcludingInterest')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.nonOperatingIncomeExcludingInterest')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.nonOperatingIncomeExcludingInterest') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.nonOperatingIncomeExcludingInterest') AS DECIMAL(38,10)) WHEN json_type(v, '$.nonOperatingIncomeExcludingInterest') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.nonOperatingIncomeExcludingInterest') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.nonOperatingIncomeExcludingInterest') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.nonOperatingIncomeExcludingInterest')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.nonOperatingIncomeExcludingInterest')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS nonOperatingIncomeExcludingInterest,
         CASE WHEN (CASE WHEN json_type(v, '$.operatingIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.operatingIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.operatingIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.operatingIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.operatingIncome')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.operatingIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.operatingIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.operatingIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.operatingIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.operatingIncome')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.operatingIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.operatingIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.operatingIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.operatingIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.operatingIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.operatingIncome')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS operatingIncome,
         CASE WHEN (CASE WHEN json_type(v, '$.totalOtherIncomeExpensesNet') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.totalOtherIncomeExpensesNet') AS DECIMAL(38,10)) WHEN json_type(v, '$.totalOtherIncomeExpensesNet') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.totalOtherIncomeExpensesNet') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.totalOtherIncomeExpensesNet') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.totalOtherIncomeExpensesNet')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.totalOtherIncomeExpensesNet')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.totalOtherIncomeExpensesNet') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.totalOtherIncomeExpensesNet') AS DECIMAL(38,10)) WHEN json_type(v, '$.totalOtherIncomeExpensesNet') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.totalOtherIncomeExpensesNet') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.totalOtherIncomeExpensesNet') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.totalOtherIncomeExpensesNet')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.totalOtherIncomeExpensesNet')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.totalOtherIncomeExpensesNet') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.totalOtherIncomeExpensesNet') AS DECIMAL(38,10)) WHEN json_type(v, '$.totalOtherIncomeExpensesNet') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.totalOtherIncomeExpensesNet') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.totalOtherIncomeExpensesNet') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.totalOtherIncomeExpensesNet')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.totalOtherIncomeExpensesNet')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS totalOtherIncomeExpensesNet,
         CASE WHEN (CASE WHEN json_type(v, '$.incomeBeforeTax') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.incomeBeforeTax') AS DECIMAL(38,10)) WHEN json_type(v, '$.incomeBeforeTax') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.incomeBeforeTax') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.incomeBeforeTax') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.incomeBeforeTax')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.incomeBeforeTax')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.incomeBeforeTax') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.incomeBeforeTax') AS DECIMAL(38,10)) WHEN json_type(v, '$.incomeBeforeTax') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.incomeBeforeTax') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.incomeBeforeTax') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.incomeBeforeTax')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.incomeBeforeTax')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.incomeBeforeTax') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.incomeBeforeTax') AS DECIMAL(38,10)) WHEN json_type(v, '$.incomeBeforeTax') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.incomeBeforeTax') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.incomeBeforeTax') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.incomeBeforeTax')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.incomeBeforeTax')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS incomeBeforeTax,
         CASE WHEN (CASE WHEN json_type(v, '$.incomeTaxExpense') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.incomeTaxExpense') AS DECIMAL(38,10)) WHEN json_type(v, '$.incomeTaxExpense') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.incomeTaxExpense') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.incomeTaxExpense') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.incomeTaxExpense')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.incomeTaxExpense')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.incomeTaxExpense') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.incomeTaxExpense') AS DECIMAL(38,10)) WHEN json_type(v, '$.incomeTaxExpense') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.incomeTaxExpense') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.incomeTaxExpense') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.incomeTaxExpense')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.incomeTaxExpense')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.incomeTaxExpense') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.incomeTaxExpense') AS DECIMAL(38,10)) WHEN json_type(v, '$.incomeTaxExpense') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.incomeTaxExpense') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.incomeTaxExpense') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.incomeTaxExpense')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.incomeTaxExpense')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS incomeTaxExpense,
         CASE WHEN (CASE WHEN json_type(v, '$.netIncomeFromContinuingOperations') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netIncomeFromContinuingOperations') AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncomeFromContinuingOperations') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netIncomeFromContinuingOperations') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncomeFromContinuingOperations') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netIncomeFromContinuingOperations')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netIncomeFromContinuingOperations')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.netIncomeFromContinuingOperations') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netIncomeFromContinuingOperations') AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncomeFromContinuingOperations') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netIncomeFromContinuingOperations') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncomeFromContinuingOperations') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netIncomeFromContinuingOperations')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netIncomeFromContinuingOperations')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.netIncomeFromContinuingOperations') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netIncomeFromContinuingOperations') AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncomeFromContinuingOperations') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netIncomeFromContinuingOperations') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncomeFromContinuingOperations') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netIncomeFromContinuingOperations')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netIncomeFromContinuingOperations')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS netIncomeFromContinuingOperations,
         CASE WHEN (CASE WHEN json_type(v, '$.netIncomeFromDiscontinuedOperations') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netIncomeFromDiscontinuedOperations') AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncomeFromDiscontinuedOperations') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netIncomeFromDiscontinuedOperations') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncomeFromDiscontinuedOperations') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netIncomeFromDiscontinuedOperations')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netIncomeFromDiscontinuedOperations')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.netIncomeFromDiscontinuedOperations') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netIncomeFromDiscontinuedOperations') AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncomeFromDiscontinuedOperations') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netIncomeFromDiscontinuedOperations') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncomeFromDiscontinuedOperations') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netIncomeFromDiscontinuedOperations')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netIncomeFromDiscontinuedOperations')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.netIncomeFromDiscontinuedOperations') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netIncomeFromDiscontinuedOperations') AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncomeFromDiscontinuedOperations') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netIncomeFromDiscontinuedOperations') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncomeFromDiscontinuedOperations') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netIncomeFromDiscontinuedOperations')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netIncomeFromDiscontinuedOperations')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS netIncomeFromDiscontinuedOperations,
         CASE WHEN (CASE WHEN json_type(v, '$.otherAdjustmentsToNetIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.otherAdjustmentsToNetIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.otherAdjustmentsToNetIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.otherAdjustmentsToNetIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.otherAdjustmentsToNetIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.otherAdjustmentsToNetIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.otherAdjustmentsToNetIncome')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.otherAdjustmentsToNetIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.otherAdjustmentsToNetIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.otherAdjustmentsToNetIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.otherAdjustmentsToNetIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.otherAdjustmentsToNetIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.otherAdjustmentsToNetIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.otherAdjustmentsToNetIncome')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.otherAdjustmentsToNetIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.otherAdjustmentsToNetIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.otherAdjustmentsToNetIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.otherAdjustmentsToNetIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.otherAdjustmentsToNetIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.otherAdjustmentsToNetIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.otherAdjustmentsToNetIncome')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS otherAdjustmentsToNetIncome,
         CASE WHEN (CASE WHEN json_type(v, '$.netIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netIncome')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.netIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netIncome')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.netIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netIncome')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS netIncome,
         CASE WHEN (CASE WHEN json_type(v, '$.netIncomeDeductions') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netIncomeDeductions') AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncomeDeductions') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netIncomeDeductions') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncomeDeductions') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netIncomeDeductions')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netIncomeDeductions')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.netIncomeDeductions') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netIncomeDeductions') AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncomeDeductions') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netIncomeDeductions') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncomeDeductions') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netIncomeDeductions')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netIncomeDeductions')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.netIncomeDeductions') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.netIncomeDeductions') AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncomeDeductions') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.netIncomeDeductions') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.netIncomeDeductions') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.netIncomeDeductions')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.netIncomeDeductions')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS netIncomeDeductions,
         CASE WHEN (CASE WHEN json_type(v, '$.bottomLineNetIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.bottomLineNetIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.bottomLineNetIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.bottomLineNetIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.bottomLineNetIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.bottomLineNetIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.bottomLineNetIncome')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.bottomLineNetIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.bottomLineNetIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.bottomLineNetIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.bottomLineNetIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.bottomLineNetIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.bottomLineNetIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.bottomLineNetIncome')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.bottomLineNetIncome') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.bottomLineNetIncome') AS DECIMAL(38,10)) WHEN json_type(v, '$.bottomLineNetIncome') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.bottomLineNetIncome') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.bottomLineNetIncome') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.bottomLineNetIncome')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.bottomLineNetIncome')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS bottomLineNetIncome,
         coalesce(CASE WHEN json_type(v, '$.eps') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.eps') AS DOUBLE) END, CASE WHEN json_type(v, '$.eps') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.eps')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(TRY_CAST(replace(trim(json_extract_string(v, '$.eps')), ',', '') AS DECIMAL(38,10)) AS DOUBLE) END) AS eps,
         coalesce(CASE WHEN json_type(v, '$.epsDiluted') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.epsDiluted') AS DOUBLE) END, CASE WHEN json_type(v, '$.epsDiluted') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.epsDiluted')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(TRY_CAST(replace(trim(json_extract_string(v, '$.epsDiluted')), ',', '') AS DECIMAL(38,10)) AS DOUBLE) END) AS epsDiluted,
         CASE WHEN (CASE WHEN json_type(v, '$.weightedAverageShsOut') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.weightedAverageShsOut') AS DECIMAL(38,10)) WHEN json_type(v, '$.weightedAverageShsOut') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.weightedAverageShsOut') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.weightedAverageShsOut') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.weightedAverageShsOut')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.weightedAverageShsOut')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.weightedAverageShsOut') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.weightedAverageShsOut') AS DECIMAL(38,10)) WHEN json_type(v, '$.weightedAverageShsOut') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.weightedAverageShsOut') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.weightedAverageShsOut') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.weightedAverageShsOut')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.weightedAverageShsOut')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.weightedAverageShsOut') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.weightedAverageShsOut') AS DECIMAL(38,10)) WHEN json_type(v, '$.weightedAverageShsOut') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.weightedAverageShsOut') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.weightedAverageShsOut') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.weightedAverageShsOut')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.weightedAverageShsOut')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS weightedAverageShsOut,
         CASE WHEN (CASE WHEN json_type(v, '$.weightedAverageShsOutDil') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.weightedAverageShsOutDil') AS DECIMAL(38,10)) WHEN json_type(v, '$.weightedAverageShsOutDil') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.weightedAverageShsOutDil') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.weightedAverageShsOutDil') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.weightedAverageShsOutDil')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.weightedAverageShsOutDil')), ',', '') AS DECIMAL(38,10)) END) = floor((CASE WHEN json_type(v, '$.weightedAverageShsOutDil') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.weightedAverageShsOutDil') AS DECIMAL(38,10)) WHEN json_type(v, '$.weightedAverageShsOutDil') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.weightedAverageShsOutDil') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.weightedAverageShsOutDil') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.weightedAverageShsOutDil')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.weightedAverageShsOutDil')), ',', '') AS DECIMAL(38,10)) END)) THEN TRY_CAST((CASE WHEN json_type(v, '$.weightedAverageShsOutDil') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.weightedAverageShsOutDil') AS DECIMAL(38,10)) WHEN json_type(v, '$.weightedAverageShsOutDil') = 'DOUBLE' THEN TRY_CAST(CAST(json_extract(v, '$.weightedAverageShsOutDil') AS DOUBLE) AS DECIMAL(38,10)) WHEN json_type(v, '$.weightedAverageShsOutDil') = 'VARCHAR' AND regexp_full_match(replace(trim(json_extract_string(v, '$.weightedAverageShsOutDil')), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(trim(json_extract_string(v, '$.weightedAverageShsOutDil')), ',', '') AS DECIMAL(38,10)) END) AS BIGINT) END AS weightedAverageShsOutDil
  FROM m
)
SELECT kpartition, koffset, symbol, fiscalYear, period, revenue, grossProfit, operatingIncome, netIncome, eps,
       CAST((CASE WHEN json_type(v, '$.revenue') IS NOT NULL AND json_type(v, '$.revenue') <> 'NULL' AND revenue IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.costOfRevenue') IS NOT NULL AND json_type(v, '$.costOfRevenue') <> 'NULL' AND costOfRevenue IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.grossProfit') IS NOT NULL AND json_type(v, '$.grossProfit') <> 'NULL' AND grossProfit IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.researchAndDevelopmentExpenses') IS NOT NULL AND json_type(v, '$.researchAndDevelopmentExpenses') <> 'NULL' AND researchAndDevelopmentExpenses IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.generalAndAdministrativeExpenses') IS NOT NULL AND json_type(v, '$.generalAndAdministrativeExpenses') <> 'NULL' AND generalAndAdministrativeExpenses IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.sellingAndMarketingExpenses') IS NOT NULL AND json_type(v, '$.sellingAndMarketingExpenses') <> 'NULL' AND sellingAndMarketingExpenses IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.sellingGeneralAndAdministrativeExpenses') IS NOT NULL AND json_type(v, '$.sellingGeneralAndAdministrativeExpenses') <> 'NULL' AND sellingGeneralAndAdministrativeExpenses IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.otherExpenses') IS NOT NULL AND json_type(v, '$.otherExpenses') <> 'NULL' AND otherExpenses IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.operatingExpenses') IS NOT NULL AND json_type(v, '$.operatingExpenses') <> 'NULL' AND operatingExpenses IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.costAndExpenses') IS NOT NULL AND json_type(v, '$.costAndExpenses') <> 'NULL' AND costAndExpenses IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.netInterestIncome') IS NOT NULL AND json_type(v, '$.netInterestIncome') <> 'NULL' AND netInterestIncome IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.interestIncome') IS NOT NULL AND json_type(v, '$.interestIncome') <> 'NULL' AND interestIncome IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.interestExpense') IS NOT NULL AND json_type(v, '$.interestExpense') <> 'NULL' AND interestExpense IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.depreciationAndAmortization') IS NOT NULL AND json_type(v, '$.depreciationAndAmortization') <> 'NULL' AND depreciationAndAmortization IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.ebitda') IS NOT NULL AND json_type(v, '$.ebitda') <> 'NULL' AND ebitda IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.ebit') IS NOT NULL AND json_type(v, '$.ebit') <> 'NULL' AND ebit IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.nonOperatingIncomeExcludingInterest') IS NOT NULL AND json_type(v, '$.nonOperatingIncomeExcludingInterest') <> 'NULL' AND nonOperatingIncomeExcludingInterest IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.operatingIncome') IS NOT NULL AND json_type(v, '$.operatingIncome') <> 'NULL' AND operatingIncome IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.totalOtherIncomeExpensesNet') IS NOT NULL AND json_type(v, '$.totalOtherIncomeExpensesNet') <> 'NULL' AND totalOtherIncomeExpensesNet IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.incomeBeforeTax') IS NOT NULL AND json_type(v, '$.incomeBeforeTax') <> 'NULL' AND incomeBeforeTax IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.incomeTaxExpense') IS NOT NULL AND json_type(v, '$.incomeTaxExpense') <> 'NULL' AND incomeTaxExpense IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.netIncomeFromContinuingOperations') IS NOT NULL AND json_type(v, '$.netIncomeFromContinuingOperations') <> 'NULL' AND netIncomeFromContinuingOperations IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.netIncomeFromDiscontinuedOperations') IS NOT NULL AND json_type(v, '$.netIncomeFromDiscontinuedOperations') <> 'NULL' AND netIncomeFromDiscontinuedOperations IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.otherAdjustmentsToNetIncome') IS NOT NULL AND json_type(v, '$.otherAdjustmentsToNetIncome') <> 'NULL' AND otherAdjustmentsToNetIncome IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.netIncome') IS NOT NULL AND json_type(v, '$.netIncome') <> 'NULL' AND netIncome IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.netIncomeDeductions') IS NOT NULL AND json_type(v, '$.netIncomeDeductions') <> 'NULL' AND netIncomeDeductions IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.bottomLineNetIncome') IS NOT NULL AND json_type(v, '$.bottomLineNetIncome') <> 'NULL' AND bottomLineNetIncome IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.eps') IS NOT NULL AND json_type(v, '$.eps') <> 'NULL' AND eps IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.epsDiluted') IS NOT NULL AND json_type(v, '$.epsDiluted') <> 'NULL' AND epsDiluted IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.weightedAverageShsOut') IS NOT NULL AND json_type(v, '$.weightedAverageShsOut') <> 'NULL' AND weightedAverageShsOut IS NULL THEN 1 ELSE 0 END +
         CASE WHEN json_type(v, '$.weightedAverageShsOutDil') IS NOT NULL AND json_type(v, '$.weightedAverageShsOutDil') <> 'NULL' AND weightedAverageShsOutDil IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS n_failed
FROM c
