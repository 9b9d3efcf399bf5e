-- uses: current_requests, comps_table
SELECT target, peer_pos, c.* EXCLUDE (peer_pos)
FROM current_requests r JOIN comps_table c ON c.request_id = r.request_id
