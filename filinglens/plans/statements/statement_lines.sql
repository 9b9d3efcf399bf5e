-- uses: ranked_candidates
SELECT cik, period_type, line_name, period_end, val, tag, unit, period_start, filed, accn, fact_id
FROM ranked_candidates
WHERE NOT amends
QUALIFY preference = min(preference) OVER (PARTITION BY cik, period_type, line_name, period_end)
