-- uses: current_requests, comps_table
-- The distinct members of each target's latest request.
SELECT DISTINCT target, ticker, price, ttm_ebitda, ev_ebitda FROM current_requests JOIN comps_table USING (request_id)
