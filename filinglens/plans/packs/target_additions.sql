-- uses: current_requests, ingest_company_facts
-- The new facts of the requested targets.
FROM ingest_company_facts WHERE cik IN (SELECT cik FROM current_requests)
