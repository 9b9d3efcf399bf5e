-- Each company's document name and freshness.
SELECT cik, ticker, printf('CIK%010d.json', cik) AS file_name,
       (SELECT count(*) FROM fact_documents d WHERE d.cik = c.cik) AS n_deliveries,
       (SELECT max(fetched_at) FROM fact_documents d WHERE d.cik = c.cik) AS last_fetched_at,
       (SELECT max(filed) FROM facts f WHERE f.cik = c.cik) AS last_filed
FROM companies c
