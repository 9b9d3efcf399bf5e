-- uses: current_requests, served_members, comps_table, comps_as_requested, periodic_facts
WITH members AS (
    SELECT DISTINCT r.target, request_id, m.ticker,
           EXISTS (FROM periodic_facts f
                   WHERE f.cik = m.cik AND NOT amends AND filed > m.requested_at::DATE) AS refiled,
           today.price IS DISTINCT FROM back_then.price AS repriced
    FROM current_requests r
    JOIN served_members m USING (request_id)
    JOIN comps_table today USING (request_id, peer_pos)
    JOIN comps_as_requested back_then USING (request_id, peer_pos)
)
SELECT target, request_id, count(*) AS n_members, count(*) FILTER (refiled) AS n_refiled,
       count(*) FILTER (repriced) AS n_repriced, bool_or(refiled OR repriced) AS is_stale
FROM members
GROUP BY target, request_id
