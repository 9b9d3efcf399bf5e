-- uses: current_requests
SELECT target, unnest(['WACC', 'Terminal_Growth']) AS assumption, unnest([0.10, 0.03])::DOUBLE AS value
FROM current_requests
WHERE cik IS NOT NULL
