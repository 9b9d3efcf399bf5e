-- uses: served_members, normalize_quotes, kpi_history
WITH quotes AS (
    FROM normalize_quotes QUALIFY quote_id = max(quote_id) OVER (PARTITION BY ticker, fetched_at)
)
SELECT * EXCLUDE (quote_id, known_on),
       ev / nullif(ttm_revenue, 0) AS ev_revenue, ev / nullif(ttm_ebitda, 0) AS ev_ebitda, quote_id, known_on
FROM (
    SELECT request_id, peer_pos, m.ticker, price, market_cap,
           market_cap + coalesce(total_debt, 0) - coalesce(cash, 0) AS ev,
           coalesce(k.ttm_revenue, q.ttm_revenue) AS ttm_revenue, coalesce(k.ttm_ebitda, q.ttm_ebitda) AS ttm_ebitda,
           quote_id, known_on
    FROM served_members m
    ASOF LEFT JOIN quotes q ON q.ticker = m.ticker AND m.requested_at >= q.fetched_at
    ASOF LEFT JOIN kpi_history k ON k.cik = m.cik AND m.requested_at::DATE >= k.known_on
)
