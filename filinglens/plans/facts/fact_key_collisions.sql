-- Facts of one filing that share a period end.
SELECT cik, taxonomy, tag, unit, period_end, accn, count(*) AS n_rows,
       count(DISTINCT coalesce(period_start::TEXT, 'none')) AS n_starts,
       min(period_end - period_start)::INT AS shortest_days, max(period_end - period_start)::INT AS longest_days
FROM facts
WHERE accn IS NOT NULL
GROUP BY cik, taxonomy, tag, unit, period_end, accn
HAVING count(*) > 1
