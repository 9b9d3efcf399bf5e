-- uses: periodic_facts, default_mapping
-- All mapped facts with a value, amendments included. Among any of them the smallest `preference` wins.
SELECT *, row_number() OVER (
           ORDER BY tag_rank, coalesce(filed, DATE '1900-01-01') DESC, unit_rank,
                    accn DESC NULLS LAST, period_start DESC NULLS LAST, unit, val, fact_id
       ) AS preference
FROM periodic_facts JOIN default_mapping USING (taxonomy, tag)
WHERE isfinite(val)
