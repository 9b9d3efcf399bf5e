-- uses: trailing_values
SELECT cik,
       sum(val) FILTER (line_name = 'revenue') AS ttm_revenue,
       sum(val) FILTER (line_name = 'operating_income') + sum(val) FILTER (line_name = 'da') AS ttm_ebitda,
       max(val) FILTER (line_name = 'cash') AS cash,
       max(val) FILTER (line_name = 'total_debt') AS total_debt,
       count(*) FILTER (line_name = 'revenue') AS n_revenue,
       count(*) FILTER (line_name = 'operating_income') AS n_operating_income,
       count(*) FILTER (line_name = 'da') AS n_da
FROM trailing_values
GROUP BY cik
