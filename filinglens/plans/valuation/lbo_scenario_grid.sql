-- uses: universe_multiples
WITH deals AS (
    SELECT cik, ttm_ebitda AS ebitda, unnest((SELECT list(s) FROM lbo_scenarios s), recursive := true)
    FROM universe_multiples
    WHERE ttm_ebitda IS NOT NULL
), results AS (
    SELECT cik, scenario, ebitda,
           ebitda * entry_multiple AS entry_ev, ebitda * leverage AS entry_debt, entry_ev - entry_debt AS entry_equity,
           ebitda * pow(1 + ebitda_cagr, hold_years) AS exit_ebitda, exit_ebitda * exit_multiple AS exit_ev,
           entry_debt * pow(1 - paydown, hold_years) AS exit_debt, exit_ev - exit_debt AS exit_equity,
           exit_equity / nullif(entry_equity, 0) AS moic,
           CASE WHEN isfinite(moic) AND moic >= 0 THEN pow(moic, 1 / nullif(hold_years, 0)) - 1 END AS irr
    FROM deals
)
SELECT cik, scenario,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (cik, scenario))) THEN COLUMNS(* EXCLUDE (cik, scenario)) END
FROM results
