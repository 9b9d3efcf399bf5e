-- uses: statement_lines
WITH revenues AS (
    SELECT year(period_end)::INT AS end_year, cik, arg_max(val, period_end) AS revenue
    FROM statement_lines
    WHERE period_type = 'FY' AND line_name = 'revenue' AND unit = 'USD' AND val > 0
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY end_year ORDER BY revenue DESC) AS revenue_rank,
           cume_dist() OVER (PARTITION BY end_year ORDER BY revenue) AS revenue_percentile,
           revenue / sum(revenue) OVER (PARTITION BY end_year) AS revenue_share
    FROM revenues
)
SELECT r.*, prior.revenue_rank - r.revenue_rank AS places_gained
FROM ranked r LEFT JOIN ranked prior ON prior.cik = r.cik AND prior.end_year = r.end_year - 1
