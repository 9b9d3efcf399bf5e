-- uses: discrete_quarters
WITH years AS (
    SELECT cik, line_name, period_end, sum(val) OVER last_four AS total, list(period_end) OVER last_four AS ends
    FROM discrete_quarters
    WHERE line_name IN ('revenue', 'operating_income', 'da')
    WINDOW last_four AS (PARTITION BY cik, line_name ORDER BY period_end ROWS 3 PRECEDING)
)
SELECT cik, period_end,
       max(total) FILTER (line_name = 'revenue') AS ttm_revenue,
       max(total) FILTER (line_name = 'operating_income') + max(total) FILTER (line_name = 'da') AS ttm_ebitda
FROM (SELECT * REPLACE (list_sort(ends) AS ends) FROM years)
WHERE ends[2] - ends[1] BETWEEN 80 AND 100
  AND ends[3] - ends[2] BETWEEN 80 AND 100
  AND ends[4] - ends[3] BETWEEN 80 AND 100
GROUP BY cik, period_end
