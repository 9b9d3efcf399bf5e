-- The revenue facts of all requested targets.
SELECT fact_id, ticker AS target, cik, unit, period_start, period_end, form, filed, accn, val
FROM facts JOIN companies USING (cik)
WHERE taxonomy = 'us-gaap' AND tag = 'Revenues'
  AND ticker IN (SELECT upper(replace(target_ticker, 'ß', 'SS')) FROM pack_requests)
