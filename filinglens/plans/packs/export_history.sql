-- uses: current_requests, statement_history
SELECT target, period_type,
       (row_number() OVER (PARTITION BY target, period_type ORDER BY h.period_end) - 1)::INT AS row_no,
       strftime(h.period_end, '%Y-%m-%d') AS period_end, h.* EXCLUDE (cik, period_type, period_end)
FROM current_requests r JOIN statement_history h ON h.cik = r.cik
