-- uses: mapping_table, periodic_facts
SELECT mapping_name, cik, period_type, line_name, period_end, val, taxonomy, tag, unit, fact_id
FROM periodic_facts JOIN mapping_table USING (taxonomy, tag)
WHERE NOT amends AND isfinite(val)
QUALIFY row_number() OVER (
    PARTITION BY mapping_name, cik, period_type, line_name, period_end
    ORDER BY line_order, tag_rank, coalesce(filed, DATE '1900-01-01') DESC,
             list_position(unit_priority, unit) NULLS LAST, accn DESC, period_start DESC, unit, val, fact_id
) = 1
