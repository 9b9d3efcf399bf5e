-- The first stored row of each natural key.
SELECT fact_id, cik, taxonomy, tag, unit, period_start, period_end, accn, form, filed, val,
       count(*) OVER copies AS n_copies
FROM facts
WINDOW copies AS (PARTITION BY cik, taxonomy, tag, unit, period_start, period_end, accn)
QUALIFY fact_id = min(fact_id) OVER copies
