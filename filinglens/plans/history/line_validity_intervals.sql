-- uses: ranked_candidates
WITH known AS (
    SELECT DISTINCT cik, period_type, line_name, period_end, filed,
           arg_min(val, preference) OVER (PARTITION BY cik, period_type, line_name, period_end ORDER BY filed) AS val
    FROM ranked_candidates
    WHERE NOT amends AND filed IS NOT NULL
), changes AS (
    FROM known
    QUALIFY val IS DISTINCT FROM lag(val) OVER (PARTITION BY cik, period_type, line_name, period_end ORDER BY filed)
)
SELECT cik, period_type, line_name, period_end, filed AS valid_from,
       lead(filed) OVER (PARTITION BY cik, period_type, line_name, period_end ORDER BY filed) AS valid_to, val
FROM changes
