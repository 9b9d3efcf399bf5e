-- uses: statement_lines
-- The last four quarterly values of each flow and the last of each balance.
SELECT *, (row_number() OVER (PARTITION BY cik, line_name ORDER BY period_end DESC) - 1)::INT AS recency
FROM statement_lines
WHERE period_type = 'Q'
QUALIFY recency < CASE WHEN line_name IN ('cash', 'total_debt') THEN 1 ELSE 4 END
