-- uses: latest_per_end, default_mapping
SELECT cik, period_type, line_name, period_end, unit,
       max(val) FILTER (tag_rank = 0) AS first_val,
       max(val) FILTER (tag_rank = 1) AS second_val,
       max(val) FILTER (tag_rank = 2) AS third_val,
       count(DISTINCT val) > 1 AS disagree
FROM latest_per_end JOIN default_mapping USING (taxonomy, tag)
GROUP BY ALL
