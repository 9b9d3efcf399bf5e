-- uses: current_requests, incomplete_comps
SELECT target, peer_pos, ticker, missing_revenue, missing_ebitda
FROM current_requests JOIN incomplete_comps USING (request_id)
