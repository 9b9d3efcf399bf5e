-- uses: normalize_quotes
SELECT ticker, fetched_at::DATE AS quote_date, first(price ORDER BY fetched_at, quote_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY fetched_at, quote_id) AS close_price,
       count(*) AS n_quotes, close_price / open_price AS day_move
FROM normalize_quotes
WHERE price > 0
GROUP BY ticker, quote_date
