-- uses: ranked_candidates
-- The best reported and the best derived value of each quarter.
WITH figures AS (
    FROM ranked_candidates
    WHERE NOT amends AND unit = 'USD' AND period_start IS NOT NULL AND line_name NOT IN ('cash', 'total_debt')
    QUALIFY preference = min(preference) OVER (PARTITION BY cik, line_name, period_start, period_end)
), quarters AS (
    SELECT cik, line_name, period_end, val, 'reported' AS basis, period_start, NULL AS earlier_end
    FROM figures
    WHERE period_end - period_start BETWEEN 80 AND 100
    UNION ALL
    SELECT cik, line_name, later.period_end, later.val - earlier.val, 'derived', period_start, earlier.period_end
    FROM figures later JOIN figures earlier USING (cik, line_name, period_start)
    WHERE later.period_end - earlier.period_end BETWEEN 80 AND 100
)
SELECT cik, line_name, period_end, val, basis
FROM quarters
QUALIFY row_number() OVER (
    PARTITION BY cik, line_name, period_end, basis ORDER BY period_start DESC, earlier_end DESC
) = 1
