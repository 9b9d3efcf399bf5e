-- The users' mappings as one row per tag.
WITH lines AS (
    SELECT mapping_name, coalesce(unit_priority, ['USD']) AS unit_priority,
           generate_subscripts(line_defs, 1) - 1 AS line_order, unnest(line_defs) AS line
    FROM mapping_files
), rules AS (
    SELECT *, generate_subscripts(line.refs, 1) - 1 AS tag_rank, unnest(line.refs) AS ref FROM lines
)
SELECT mapping_name, line_order::INT AS line_order, tag_rank::INT AS tag_rank,
       line.line_name, ref.taxonomy, ref.tag, unit_priority,
       (SELECT count(*) FROM facts f WHERE f.taxonomy = ref.taxonomy AND f.tag = ref.tag) AS n_facts
FROM rules
WHERE line.line_name IS NOT NULL AND ref.taxonomy IS NOT NULL AND ref.tag IS NOT NULL
