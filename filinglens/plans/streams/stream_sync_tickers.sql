-- uses: sync_tickers
SELECT cik, ticker, company_name FROM sync_tickers
