-- The members of every pack request, with their companies.
WITH lists AS (
    SELECT request_id, upper(replace(target_ticker, 'ß', 'SS')) AS target,
           [upper(regexp_replace(item, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g'))
            FOR item IN string_split(replace(coalesce(peers, ''), 'ß', 'SS'), ',')] AS items
    FROM pack_requests
), members AS (
    SELECT request_id, generate_subscripts(tickers, 1) - 1 AS peer_pos, unnest(tickers) AS ticker
    FROM (SELECT request_id, [target] || [item FOR item IN items IF item <> ''] AS tickers FROM lists)
)
SELECT request_id, peer_pos::INT AS peer_pos, ticker, cik, company_name, cik IS NOT NULL AS is_known
FROM members LEFT JOIN companies USING (ticker)
