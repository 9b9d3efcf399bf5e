-- uses: statement_lines
SELECT cik, period_type, line_name, period_end, unit, fact_id, val,
       median(abs(val)) OVER series AS median_abs, abs(val) / median_abs AS times_median
FROM statement_lines
WHERE val <> 0
WINDOW series AS (PARTITION BY cik, period_type, line_name, unit)
QUALIFY count(*) OVER series >= 4 AND (abs(val) > 100 * median_abs OR abs(val) < median_abs / 100)
