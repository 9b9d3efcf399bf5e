-- uses: universe_multiples, company_kpis, latest_quotes
SELECT *,
       CASE WHEN own_val IS NULL AND vendor_val IS NULL THEN 'neither'
            WHEN own_val IS NULL THEN 'vendor_only'
            WHEN vendor_val IS NULL THEN 'own_only'
            ELSE 'both' END AS availability,
       (own_val - vendor_val) / nullif(abs(vendor_val), 0) AS relative_gap
FROM (
    SELECT cik, unnest(['ttm_revenue', 'ttm_ebitda', 'ev']) AS metric,
           unnest([k.ttm_revenue, k.ttm_ebitda, u.ev]) AS own_val,
           unnest([q.ttm_revenue, q.ttm_ebitda, q.ev]) AS vendor_val
    FROM universe_multiples u LEFT JOIN company_kpis k USING (cik) LEFT JOIN latest_quotes q USING (ticker)
)
