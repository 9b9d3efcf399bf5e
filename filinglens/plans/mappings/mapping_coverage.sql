-- uses: statement_history, statement_lines, default_mapping
WITH cells AS (
    SELECT cik, period_type, period_end, unnest((SELECT list(DISTINCT line_name) FROM default_mapping)) AS line_name
    FROM statement_history
)
SELECT period_type, year(period_end)::INT AS end_year, line_name, count(*) AS n_periods, count(val) AS n_filled,
       count(val) / count(*) AS coverage, count(*) FILTER (tag_rank > 0) AS n_fallback,
       count(DISTINCT cik) - count(DISTINCT cik) FILTER (val IS NOT NULL) AS n_companies_missing
FROM cells
LEFT JOIN statement_lines USING (cik, period_type, period_end, line_name)
LEFT JOIN default_mapping USING (line_name, tag)
GROUP BY ALL
