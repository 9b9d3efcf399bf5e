-- uses: statement_lines
SELECT cik, line_name, period_end, sum(val) OVER last_four AS ttm_val, count(*) OVER last_four AS n_values,
       min(period_end) OVER last_four AS first_period_end
FROM statement_lines
WHERE period_type = 'Q' AND line_name NOT IN ('cash', 'total_debt')
WINDOW last_four AS (PARTITION BY cik, line_name ORDER BY period_end ROWS 3 PRECEDING)
