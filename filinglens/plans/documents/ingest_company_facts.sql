-- uses: observations
SELECT * EXCLUDE (fetched_at, reason)
FROM observations o
WHERE reason IS NULL AND NOT EXISTS (
    FROM facts f
    WHERE f.cik = o.cik AND f.taxonomy = o.taxonomy AND f.tag = o.tag AND f.unit = o.unit
      AND f.period_end = o.period_end
      AND f.period_start IS NOT DISTINCT FROM o.period_start AND f.accn IS NOT DISTINCT FROM o.accn
)
QUALIFY row_number() OVER (
    PARTITION BY cik, taxonomy, tag, unit, period_start, period_end, accn
    ORDER BY fetched_at, delivery_id, obs_pos
) = 1
