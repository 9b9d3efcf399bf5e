-- uses: trailing_values
SELECT cik, line_name, recency, kpi, period_start, period_end, val, tag, unit, filed, accn, fact_id
FROM trailing_values
JOIN (VALUES
    ('revenue', 'ttm_revenue'), ('operating_income', 'ttm_ebitda'), ('da', 'ttm_ebitda'),
    ('cash', 'cash'), ('total_debt', 'total_debt')
) AS feeds (line_name, kpi) USING (line_name)
