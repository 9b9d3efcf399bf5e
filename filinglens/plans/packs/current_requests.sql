-- The latest request of every target, with its company if it has one.
SELECT upper(replace(target_ticker, 'ß', 'SS')) AS target, request_id, requested_at, cik
FROM pack_requests LEFT JOIN companies ON ticker = upper(replace(target_ticker, 'ß', 'SS'))
QUALIFY row_number() OVER (PARTITION BY target ORDER BY requested_at DESC, request_id DESC) = 1
