-- uses: latest_quotes
SELECT cik, ticker, period_end AS shares_date, val AS shares, price * val AS own_market_cap,
       market_cap AS vendor_market_cap, market_cap / own_market_cap - 1 AS relative_gap
FROM facts JOIN companies USING (cik) JOIN latest_quotes USING (ticker)
WHERE taxonomy = 'dei' AND unit = 'shares' AND val > 0 AND isfinite(val) AND price > 0
  AND tag IN ('EntityCommonStockSharesOutstanding', 'EntitySharesInIssue')
QUALIFY row_number() OVER (PARTITION BY cik ORDER BY period_end DESC, filed DESC NULLS LAST, fact_id) = 1
