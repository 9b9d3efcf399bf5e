-- uses: periodic_facts
SELECT cik, period_type, taxonomy, tag, period_end, val, unit, form, filed, accn, fact_id,
       count(*) OVER versions AS n_versions
FROM periodic_facts
WHERE NOT amends AND isfinite(val)
WINDOW versions AS (PARTITION BY cik, period_type, taxonomy, tag, period_end)
QUALIFY row_number() OVER (
    versions
    ORDER BY coalesce(filed, DATE '1900-01-01') DESC, unit_rank, accn DESC, period_start DESC, unit, val, fact_id
) = 1
