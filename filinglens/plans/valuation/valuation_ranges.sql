-- uses: current_requests, comps_table, peer_valuation, dcf_sensitivity, lbo_model
WITH ranges AS (
    SELECT request_id, metric AS method,
           [multiple * CASE metric WHEN 'ev_revenue' THEN ttm_revenue ELSE ttm_ebitda END
            FOR multiple IN [lower_quartile, median_multiple, upper_quartile]] AS evs
    FROM peer_valuation JOIN comps_table USING (request_id)
    WHERE peer_pos = 0 AND implied_ev IS NOT NULL
    UNION ALL
    SELECT request_id, 'dcf', list(dcf_ev ORDER BY wacc_bp DESC)
    FROM current_requests JOIN dcf_sensitivity USING (cik)
    WHERE growth_bp = 300 AND wacc_bp BETWEEN 900 AND 1100 AND dcf_ev > 0
    GROUP BY request_id
    UNION ALL
    SELECT request_id, 'buyout', [entry_debt + exit_equity / pow(1 + hurdle, 5) FOR hurdle IN [0.25, 0.20, 0.15]]
    FROM lbo_model
    WHERE ebitda > 0
)
SELECT target, request_id, method, evs[1] AS low_ev, evs[2] AS mid_ev, evs[3] AS high_ev,
       ev AS market_ev, CASE WHEN ev > 0 THEN mid_ev / ev - 1 END AS upside
FROM current_requests JOIN ranges USING (request_id) JOIN comps_table USING (request_id)
WHERE peer_pos = 0
