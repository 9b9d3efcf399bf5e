-- uses: observations
WITH delivered AS (
    SELECT delivery_id, cik, fetched_at,
           json_array(taxonomy, tag, unit, period_start, period_end, accn)::TEXT AS fact_key,
           first(val ORDER BY obs_pos) AS val
    FROM observations WHERE reason IS NULL GROUP BY ALL
), deliveries AS (
    SELECT delivery_id, cik, count(*) AS n,
           lag(delivery_id) OVER in_turn AS previous_delivery_id, lag(count(*), 1, 0) OVER in_turn AS n_before
    FROM delivered
    GROUP BY delivery_id, cik, fetched_at
    WINDOW in_turn AS (PARTITION BY cik ORDER BY fetched_at, delivery_id)
), shared AS (
    SELECT d.delivery_id, later.val IS NOT DISTINCT FROM earlier.val AS is_same
    FROM deliveries d
    JOIN delivered later ON later.delivery_id = d.delivery_id
    JOIN delivered earlier ON earlier.delivery_id = d.previous_delivery_id AND earlier.fact_key = later.fact_key
)
SELECT delivery_id, cik, previous_delivery_id, n - count(is_same) AS n_new, n_before - count(is_same) AS n_dropped,
       count(*) FILTER (NOT is_same) AS n_revised, count(*) FILTER (is_same) AS n_unchanged
FROM deliveries LEFT JOIN shared USING (delivery_id)
GROUP BY delivery_id, cik, previous_delivery_id, n, n_before
