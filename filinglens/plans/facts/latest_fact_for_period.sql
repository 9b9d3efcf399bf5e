-- uses: periodic_facts
SELECT cik, period_type, taxonomy, tag, unit, period_end, fact_id, period_start, form, filed, accn, val
FROM periodic_facts
WHERE NOT amends
QUALIFY row_number() OVER (
    PARTITION BY cik, period_type, taxonomy, tag, unit, period_end
    ORDER BY filed DESC NULLS FIRST, accn DESC NULLS FIRST, period_start DESC NULLS LAST, fact_id
) = 1
