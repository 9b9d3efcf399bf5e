-- uses: observations
WITH deliveries AS (
    SELECT delivery_id, cik, CASE WHEN json_valid(payload) THEN json_type(payload) END AS kind FROM fact_documents
)
SELECT delivery_id, cik,
       CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'unreadable' WHEN count(obs_pos) = 0 THEN 'empty'
            ELSE 'read' END AS status,
       count(obs_pos) AS n_observations,
       count(reason) AS n_rejected,
       count(DISTINCT (taxonomy, tag, unit, period_start, period_end, accn))
           FILTER (obs_pos IS NOT NULL AND reason IS NULL) AS n_facts,
       n_observations - n_rejected - n_facts AS n_repeats
FROM deliveries LEFT JOIN observations USING (delivery_id, cik)
GROUP BY delivery_id, cik, kind
