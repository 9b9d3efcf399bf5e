-- uses: lbo_model
WITH deals AS (
    SELECT target, ebitda, unnest((SELECT list(s) FROM lbo_scenarios s), recursive := true)
    FROM (SELECT DISTINCT target, ebitda FROM lbo_model WHERE ebitda > 0)
), results AS (
    SELECT target, scenario, year_no::INT AS year_no,
           ebitda * pow(1 + ebitda_cagr, year_no) AS year_ebitda,
           ebitda * leverage * pow(1 - paydown, year_no - 1) AS opening_debt,
           opening_debt * (1 - paydown) AS closing_debt,
           opening_debt * interest_rate AS interest,
           year_ebitda / nullif(interest, 0) AS interest_cover
    FROM (SELECT *, unnest(generate_series(1, hold_years)) AS year_no FROM deals)
)
SELECT target, scenario, year_no,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (target, scenario, year_no)))
            THEN COLUMNS(* EXCLUDE (target, scenario, year_no)) END
FROM results
