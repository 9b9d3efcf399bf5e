-- uses: ingest_company_facts
FROM facts UNION ALL BY NAME FROM ingest_company_facts
