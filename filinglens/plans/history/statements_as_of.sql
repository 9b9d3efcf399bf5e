-- uses: ranked_candidates, statement_lines
WITH known AS (
    FROM ranked_candidates
    WHERE NOT amends AND filed <= DATE '2023-06-30'
    QUALIFY preference = min(preference) OVER (PARTITION BY cik, period_type, line_name, period_end)
)
SELECT cik, period_type, line_name, period_end, k.val, k.tag, k.unit, k.filed,
       s.val AS current_val, k.val <> s.val AS is_revised
FROM known k JOIN statement_lines s USING (cik, period_type, line_name, period_end)
