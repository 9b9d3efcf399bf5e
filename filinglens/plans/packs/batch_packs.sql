-- uses: refreshed_headlines
-- with: sync_tickers as companies
SELECT target, request_id, CASE WHEN cik IS NULL THEN 'unknown_ticker' ELSE 'built' END AS status,
       cik, n_comps, n_incomplete, ev_ebitda
FROM refreshed_headlines
