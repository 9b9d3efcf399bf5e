-- uses: ranked_candidates
-- Rebuilds the statements from scratch for every filing day.
WITH candidates AS (
    FROM ranked_candidates WHERE NOT amends AND period_type = 'Q' AND filed IS NOT NULL
), known AS (
    SELECT c.cik, known_on, line_name, period_end, arg_min(val, preference) AS val
    FROM (SELECT DISTINCT cik, filed AS known_on FROM candidates) days
    JOIN candidates c ON c.cik = days.cik AND c.filed <= days.known_on
    GROUP BY ALL
), counted AS (
    FROM known QUALIFY row_number() OVER (PARTITION BY cik, known_on, line_name ORDER BY period_end DESC) <= 4
)
SELECT cik, known_on,
       sum(val) FILTER (line_name = 'revenue') AS ttm_revenue,
       sum(val) FILTER (line_name = 'operating_income') + sum(val) FILTER (line_name = 'da') AS ttm_ebitda,
       arg_max(val, period_end) FILTER (line_name = 'cash') AS cash,
       arg_max(val, period_end) FILTER (line_name = 'total_debt') AS total_debt
FROM counted
GROUP BY cik, known_on
