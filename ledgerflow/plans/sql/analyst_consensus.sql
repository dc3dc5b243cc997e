-- Mean of each analyst's latest estimate per symbol and fiscal quarter.
WITH n AS (
  SELECT symbol, trim(fiscalYear) AS fiscalYear, upper(trim(period)) AS period, analyst,
         revenue_estimate, eps_estimate, net_income_estimate,
         row_number() OVER (PARTITION BY symbol, trim(fiscalYear), upper(trim(period)), analyst
                            ORDER BY published_at DESC, estimate_id DESC) AS rn
  FROM analyst_estimates
)
SELECT symbol, fiscalYear, period, CAST(count(*) AS INTEGER) AS n_analysts,
       avg(revenue_estimate) AS revenue_consensus, avg(eps_estimate) AS eps_consensus,
       avg(net_income_estimate) AS net_income_consensus
FROM n WHERE rn = 1
GROUP BY 1, 2, 3
