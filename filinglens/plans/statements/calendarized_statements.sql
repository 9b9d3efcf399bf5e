-- uses: statement_lines
SELECT cik, line_name, unit, year(day)::INTEGER AS calendar_year, fsum(share) AS val, count(*)::INTEGER AS n_days,
       count(*) = dayofyear(make_date(calendar_year, 12, 31)) AS is_complete
FROM (
    SELECT cik, line_name, unit, period_start + step::INTEGER AS day,
           arg_max(val / (period_end - period_start + 1), period_end) AS share
    FROM statement_lines JOIN range(381) steps(step) ON step <= period_end - period_start
    WHERE period_type = 'FY' AND line_name NOT IN ('cash', 'total_debt') AND period_end - period_start BETWEEN 350 AND 380
    GROUP BY ALL
)
GROUP BY cik, line_name, unit, calendar_year
