-- uses: ingest_company_facts
FROM ingest_company_facts
