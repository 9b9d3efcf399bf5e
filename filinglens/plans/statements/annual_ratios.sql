-- uses: statement_history
WITH years AS (
    SELECT *, operating_income + da AS ebitda,
           (SELECT first(prior.revenue ORDER BY prior.period_end DESC) FROM statement_history prior
            WHERE prior.cik = y.cik AND prior.period_type = 'FY'
              AND y.period_end - prior.period_end BETWEEN 350 AND 380) AS prior_revenue
    FROM statement_history y
    WHERE period_type = 'FY'
)
SELECT cik, period_end,
       CASE WHEN prior_revenue > 0 THEN revenue / prior_revenue - 1 END AS revenue_growth,
       (revenue - cogs) / nullif(revenue, 0) AS gross_margin,
       ebitda / nullif(revenue, 0) AS ebitda_margin,
       net_income / nullif(revenue, 0) AS net_margin,
       capex / nullif(revenue, 0) AS capex_share,
       (coalesce(total_debt, 0) - coalesce(cash, 0)) / nullif(ebitda, 0) AS net_debt_ebitda,
       ebitda / nullif(interest_expense, 0) AS interest_cover
FROM years
