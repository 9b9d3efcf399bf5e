-- uses: universe_multiples
SELECT cik, (row_number() OVER (ORDER BY ev_ebitda, cik))::INT AS screen_rank, ticker, ev_ebitda,
       ev - 5 * ttm_ebitda AS entry_equity,
       ttm_ebitda * pow(1.06, 5) * 10 - 5 * ttm_ebitda * pow(0.9, 5) AS exit_equity,
       exit_equity / entry_equity AS moic, pow(moic, 1 / 5) - 1 AS irr
FROM universe_multiples
WHERE ttm_ebitda > 0 AND ev > 5 * ttm_ebitda
QUALIFY screen_rank <= 25
