-- uses: read_ticker_directory
WITH states AS (
    FROM read_ticker_directory
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY cik, fetched_at ORDER BY directory_id DESC, entry_pos DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY cik ORDER BY fetched_at)
            - row_number() OVER (PARTITION BY cik, ticker, company_name ORDER BY fetched_at) AS island
    FROM states
)
SELECT cik, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY cik ORDER BY min(fetched_at)) AS valid_to,
       ticker, company_name, count(*) AS n_sightings
FROM islands
GROUP BY cik, ticker, company_name, island
