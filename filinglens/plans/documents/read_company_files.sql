-- uses: observations
WITH landed AS (
    SELECT delivery_id, cik FROM fact_documents
    WHERE payload IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cik ORDER BY fetched_at DESC, delivery_id DESC) = 1
)
SELECT cik, printf('CIK%010d.json', cik) AS file_name, count(obs_pos) AS n_observations,
       count(DISTINCT (taxonomy, tag)) FILTER (obs_pos IS NOT NULL) AS n_tags, max(period_end) AS last_period_end
FROM landed LEFT JOIN observations USING (delivery_id, cik)
GROUP BY cik
