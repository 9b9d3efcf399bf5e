-- uses: normalize_quotes
FROM normalize_quotes QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, quote_id DESC) = 1
