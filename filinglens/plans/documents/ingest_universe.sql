-- uses: resolve_tickers, observations, ingest_company_facts
SELECT ticker, n_mentions, cik,
       CASE WHEN cik IS NULL THEN 'unknown_ticker'
            WHEN cik IN (SELECT cik FROM fact_documents) THEN 'ingested'
            ELSE 'no_document' END AS status,
       (SELECT count(*) FROM observations o WHERE o.cik = t.cik) AS n_observations,
       (SELECT count(reason) FROM observations o WHERE o.cik = t.cik) AS n_rejected,
       (SELECT count(*) FROM ingest_company_facts a WHERE a.cik = t.cik) AS n_added
FROM resolve_tickers t
