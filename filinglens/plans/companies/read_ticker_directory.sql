-- Every entry of every readable directory page.
WITH pages AS (
    SELECT directory_id, fetched_at,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$.*') END AS entries
    FROM ticker_directories
), entries AS (
    SELECT directory_id, fetched_at, generate_subscripts(entries, 1) - 1 AS entry_pos, unnest(entries) AS entry
    FROM pages
)
SELECT directory_id, entry_pos::INT AS entry_pos, fetched_at,
       CASE WHEN regexp_full_match(entry ->> 'cik_str', '[0-9]{1,18}')
            THEN try_cast(entry ->> 'cik_str' AS BIGINT) END AS cik,
       upper(replace(entry ->> 'ticker', 'ß', 'SS')) AS ticker,
       entry ->> 'title' AS company_name,
       coalesce(cik IS NOT NULL AND length(ticker) <= 16 AND length(company_name) <= 256, false) AS is_valid
FROM entries
