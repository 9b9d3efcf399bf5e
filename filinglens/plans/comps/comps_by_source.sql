-- uses: served_members, company_kpis, latest_quotes
SELECT * EXCLUDE (own_revenue, own_ebitda),
       ev / nullif(ttm_revenue, 0) AS ev_revenue, ev / nullif(ttm_ebitda, 0) AS ev_ebitda,
       CASE WHEN ttm_revenue IS NULL THEN 'missing' WHEN own_revenue THEN 'filings' ELSE 'vendor' END AS revenue_origin,
       CASE WHEN ttm_ebitda IS NULL THEN 'missing' WHEN own_ebitda THEN 'filings' ELSE 'vendor' END AS ebitda_origin
FROM (
    SELECT quote_source, fallback_source, request_id, peer_pos, m.ticker, q.price, q.market_cap,
           q.market_cap + coalesce(total_debt, 0) - coalesce(cash, 0) AS ev,
           coalesce(k.ttm_revenue, f.ttm_revenue) AS ttm_revenue, coalesce(k.ttm_ebitda, f.ttm_ebitda) AS ttm_ebitda,
           k.ttm_revenue IS NOT NULL AS own_revenue, k.ttm_ebitda IS NOT NULL AS own_ebitda
    FROM (FROM served_members, (VALUES ('on'), ('off')) a(quote_source), (VALUES ('on'), ('off')) b(fallback_source)) m
    LEFT JOIN company_kpis k USING (cik)
    LEFT JOIN latest_quotes q ON q.ticker = CASE WHEN quote_source = 'on' THEN m.ticker END
    LEFT JOIN latest_quotes f ON f.ticker = CASE WHEN fallback_source = 'on' THEN m.ticker END
)
