-- uses: comps_table
WITH multiples AS (
    SELECT request_id, peer_pos, ticker, 'ev_revenue' AS metric, ev_revenue AS multiple, ttm_revenue AS base
    FROM comps_table
    UNION ALL
    SELECT request_id, peer_pos, ticker, 'ev_ebitda', ev_ebitda, ttm_ebitda FROM comps_table
), peers AS (
    SELECT DISTINCT request_id, metric, ticker, multiple FROM multiples WHERE multiple > 0
)
SELECT t.request_id, t.metric, count(p.multiple) AS n_peers,
       quantile_cont(p.multiple, 0.25) AS lower_quartile,
       quantile_cont(p.multiple, 0.5) AS median_multiple,
       quantile_cont(p.multiple, 0.75) AS upper_quartile,
       t.multiple AS target_multiple,
       CASE WHEN median_multiple > 0 AND t.base > 0 THEN median_multiple * t.base END AS implied_ev
FROM multiples t
LEFT JOIN peers p ON p.request_id = t.request_id AND p.metric = t.metric AND p.ticker <> t.ticker
WHERE t.peer_pos = 0
GROUP BY t.request_id, t.metric, t.multiple, t.base
