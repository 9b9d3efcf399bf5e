-- uses: comps_table
SELECT request_id, peer_pos, ticker, ttm_revenue IS NULL AS missing_revenue, ttm_ebitda IS NULL AS missing_ebitda
FROM comps_table
WHERE ttm_revenue IS NULL OR ttm_ebitda IS NULL
