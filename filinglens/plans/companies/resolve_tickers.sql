-- The distinct tickers of all ingest requests, with their companies.
WITH mentions AS (
    SELECT upper(regexp_replace(item, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g')) AS ticker,
           count(*) AS n_mentions
    FROM (SELECT unnest(string_split(replace(tickers, 'ß', 'SS'), ',')) AS item FROM ingest_requests)
    GROUP BY ALL
)
SELECT ticker, n_mentions, cik, company_name, cik IS NOT NULL AS is_known
FROM mentions LEFT JOIN companies USING (ticker)
WHERE ticker <> ''
