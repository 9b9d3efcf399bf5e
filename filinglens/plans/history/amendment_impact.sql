-- uses: ranked_candidates, statement_lines
WITH amended AS (
    FROM ranked_candidates
    QUALIFY preference = min(preference) OVER (PARTITION BY cik, period_type, line_name, period_end)
)
SELECT cik, period_type, line_name, period_end, s.val, a.val AS amended_val, a.form, a.filed, a.accn
FROM amended a LEFT JOIN statement_lines s USING (cik, period_type, line_name, period_end)
WHERE a.val IS DISTINCT FROM s.val
