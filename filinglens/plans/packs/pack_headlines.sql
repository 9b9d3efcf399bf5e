-- uses: current_requests, statement_history, company_kpis, comps_table, lbo_model
SELECT r.target, r.cik, r.request_id,
       (SELECT count(*) FROM statement_history h WHERE h.cik = r.cik AND period_type = 'FY') AS n_annual,
       (SELECT count(*) FROM statement_history h WHERE h.cik = r.cik AND period_type = 'Q') AS n_quarterly,
       k.ttm_revenue, k.ttm_ebitda, k.cash, k.total_debt,
       n_comps, own.ev, own.ev_revenue, own.ev_ebitda, exit_equity, irr, n_incomplete
FROM current_requests r
LEFT JOIN company_kpis k USING (cik)
LEFT JOIN lbo_model USING (request_id)
LEFT JOIN (FROM comps_table WHERE peer_pos = 0) own USING (request_id)
LEFT JOIN (
    SELECT request_id, count(*) AS n_comps,
           count(*) FILTER (ttm_revenue IS NULL OR ttm_ebitda IS NULL) AS n_incomplete
    FROM comps_table GROUP BY request_id
) USING (request_id)
