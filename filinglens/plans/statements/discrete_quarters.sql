-- uses: quarter_options
FROM quarter_options QUALIFY row_number() OVER (PARTITION BY cik, line_name, period_end ORDER BY basis = 'derived') = 1
