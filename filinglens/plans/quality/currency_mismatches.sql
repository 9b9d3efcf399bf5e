-- uses: kpi_lineage, latest_quotes
SELECT cik, ticker, nullif(upper(replace(currency, 'ß', 'SS')), '') AS quote_currency, units,
       CASE WHEN len(units) > 1 THEN 'mixed_units' ELSE 'quote_differs' END AS problem
FROM companies
JOIN (SELECT cik, list(DISTINCT unit ORDER BY unit) AS units FROM kpi_lineage GROUP BY cik) USING (cik)
LEFT JOIN latest_quotes USING (ticker)
WHERE len(units) > 1 OR units[1] <> quote_currency
