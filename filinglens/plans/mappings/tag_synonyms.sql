-- uses: latest_per_end, default_mapping, statement_lines
SELECT line_name, other.taxonomy, other.tag, count(*) AS n_pairs,
       count(*) FILTER (line.val = other.val) AS n_equal,
       count(DISTINCT cik) FILTER (line.val = other.val) AS n_companies,
       n_equal / n_pairs AS equal_share
FROM statement_lines line
JOIN (FROM latest_per_end ANTI JOIN default_mapping USING (taxonomy, tag)) other
    USING (cik, period_type, period_end, unit)
WHERE line.val <> 0
GROUP BY line_name, other.taxonomy, other.tag
HAVING n_equal > 0
