-- uses: company_kpis, kpi_lineage, statement_lines
WITH judged AS (
    SELECT cik,
           bool_or(period_end - period_start > 100) FILTER (kpi LIKE 'ttm%') AS has_cumulative,
           list(period_end ORDER BY period_end) FILTER (line_name = 'operating_income')
               <> list(period_end ORDER BY period_end) FILTER (line_name = 'da') AS ebitda_dates_differ,
           max(period_end) FILTER (kpi = 'cash') <> max(period_end) FILTER (kpi = 'total_debt') AS balance_dates_differ,
           max(period_end) FILTER (kpi = 'ttm_revenue') - min(period_end) FILTER (kpi = 'ttm_revenue') AS span
    FROM kpi_lineage GROUP BY cik
), freshness AS (
    SELECT cik, max(period_end) FILTER (period_type = 'FY') > max(period_end) FILTER (period_type = 'Q') AS is_newer
    FROM statement_lines GROUP BY cik
)
SELECT cik, least(n_revenue, n_operating_income, n_da) < 4 AS too_few,
       has_cumulative IS TRUE AS has_cumulative,
       ebitda_dates_differ IS TRUE AS ebitda_dates_differ,
       balance_dates_differ IS TRUE AS balance_dates_differ,
       is_newer IS TRUE AS annual_is_newer,
       span::INT AS revenue_span_days
FROM company_kpis LEFT JOIN judged USING (cik) LEFT JOIN freshness USING (cik)
