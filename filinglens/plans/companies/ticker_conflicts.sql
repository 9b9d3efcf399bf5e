-- uses: read_ticker_directory, sync_tickers
WITH claims AS (
    SELECT ticker, cik FROM companies UNION SELECT ticker, cik FROM read_ticker_directory WHERE is_valid
)
SELECT ticker, count(*) AS n_ciks, list(cik ORDER BY cik) AS ciks,
       (SELECT s.cik FROM sync_tickers s WHERE s.ticker = claims.ticker) AS holder_cik
FROM claims
GROUP BY ticker
HAVING count(*) > 1
