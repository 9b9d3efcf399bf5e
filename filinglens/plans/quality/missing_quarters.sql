-- uses: statement_lines
WITH ends AS (
    SELECT DISTINCT cik, period_end FROM statement_lines
    WHERE cik IN (SELECT cik FROM statement_lines WHERE period_type = 'Q')
)
SELECT later.cik, earlier.period_end AS last_before, later.period_end AS first_after,
       round((first_after - last_before) * 4 / 365.25)::INT - 1 AS n_missing
FROM ends later ASOF JOIN ends earlier ON earlier.cik = later.cik AND later.period_end > earlier.period_end
WHERE n_missing > 0
