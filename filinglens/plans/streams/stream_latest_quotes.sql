-- uses: latest_quotes
SELECT ticker, * EXCLUDE (ticker) FROM latest_quotes
