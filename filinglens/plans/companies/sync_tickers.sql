-- uses: read_ticker_directory
WITH claims AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at NULLS FIRST, directory_id, entry_pos, cik DESC) AS turn
    FROM (FROM companies UNION ALL BY NAME FROM read_ticker_directory WHERE is_valid)
), last_claims AS (
    FROM claims QUALIFY turn = max(turn) OVER (PARTITION BY cik)
), settled AS (
    SELECT cik, CASE WHEN turn = max(turn) OVER (PARTITION BY ticker) THEN ticker END AS ticker, company_name
    FROM last_claims
)
SELECT s.*,
       CASE WHEN c.cik IS NULL THEN 'inserted'
            WHEN s.ticker = c.ticker AND s.company_name = c.company_name THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM settled s LEFT JOIN companies c ON c.cik = s.cik
