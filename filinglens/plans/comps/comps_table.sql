-- uses: served_members, company_kpis, latest_quotes
SELECT *, ev / nullif(ttm_revenue, 0) AS ev_revenue, ev / nullif(ttm_ebitda, 0) AS ev_ebitda
FROM (
    SELECT request_id, peer_pos, ticker, price, market_cap,
           market_cap + coalesce(total_debt, 0) - coalesce(cash, 0) AS ev,
           coalesce(k.ttm_revenue, q.ttm_revenue) AS ttm_revenue, coalesce(k.ttm_ebitda, q.ttm_ebitda) AS ttm_ebitda
    FROM served_members LEFT JOIN company_kpis k USING (cik) LEFT JOIN latest_quotes q USING (ticker)
)
