-- uses: periodic_facts
SELECT DISTINCT cik, period_type, period_end,
       (dense_rank() OVER (PARTITION BY cik, period_type ORDER BY period_end DESC) - 1)::INT AS recency
FROM periodic_facts
WHERE NOT amends
