-- uses: latest_per_end, default_mapping, statement_lines
SELECT taxonomy, tag, count(*) AS n_values, count(DISTINCT cik) AS n_companies,
       count(DISTINCT cik) FILTER (
           cik NOT IN (SELECT cik FROM statement_lines WHERE line_name = 'revenue')
       ) AS n_without_revenue,
       max(period_end) AS last_period_end,
       (rank() OVER (ORDER BY count(DISTINCT cik) DESC))::INT AS usage_rank
FROM latest_per_end ANTI JOIN default_mapping USING (taxonomy, tag)
GROUP BY taxonomy, tag
