-- uses: normalize_quotes, kpi_history
SELECT *, ev / nullif(ttm_revenue, 0) AS ev_revenue, ev / nullif(ttm_ebitda, 0) AS ev_ebitda
FROM (
    SELECT quote_id, c.cik, fetched_at, known_on, market_cap,
           market_cap + coalesce(total_debt, 0) - coalesce(cash, 0) AS ev,
           coalesce(k.ttm_revenue, q.ttm_revenue) AS ttm_revenue, coalesce(k.ttm_ebitda, q.ttm_ebitda) AS ttm_ebitda
    FROM normalize_quotes q
    JOIN companies c USING (ticker)
    ASOF LEFT JOIN kpi_history k ON k.cik = c.cik AND q.fetched_at::DATE >= k.known_on
)
