-- uses: ranked_candidates
SELECT cik, period_type, line_name, period_end, val, tag, unit, period_start, filed, accn, fact_id, form, tag_rank
FROM ranked_candidates
WHERE NOT amends
