-- uses: statement_lines
WITH signs AS (
    SELECT cik, period_type, line_name, count(*) FILTER (val > 0) AS n_positive, count(*) FILTER (val < 0) AS n_negative
    FROM statement_lines
    GROUP BY ALL
)
SELECT cik, period_type, line_name, period_end, fact_id, val, n_positive, n_negative
FROM statement_lines JOIN signs USING (cik, period_type, line_name)
WHERE val < 0 AND n_positive > n_negative AND line_name NOT IN ('operating_income', 'net_income', 'income_tax')
