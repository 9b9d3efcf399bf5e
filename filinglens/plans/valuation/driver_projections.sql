-- uses: statement_history, annual_ratios
WITH bases AS (
    SELECT *, greatest(-0.5, least(0.5, coalesce(revenue_growth, 0))) AS growth
    FROM statement_history JOIN annual_ratios USING (cik, period_end)
    WHERE period_type = 'FY' AND revenue > 0
    QUALIFY period_end = max(period_end) OVER (PARTITION BY cik)
)
SELECT cik, year_no, period_end AS base_period_end, growth,
       revenue * pow(1 + growth, year_no) AS revenue,
       (operating_income + da) * pow(1 + growth, year_no) AS ebitda,
       income_tax * pow(1 + growth, year_no) AS income_tax,
       capex * pow(1 + growth, year_no) AS capex
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS year_no FROM bases)
