-- The series whose first and last values differ.
SELECT fact_id AS first_fact_id, cik, taxonomy, tag, unit, period_start, period_end,
       filed AS first_filed, val AS first_val,
       last(fact_id) OVER series AS last_fact_id, last(filed) OVER series AS last_filed,
       last(val) OVER series AS last_val
FROM facts
WHERE isfinite(val) AND filed IS NOT NULL
WINDOW series AS (
    PARTITION BY cik, taxonomy, tag, unit, period_start, period_end ORDER BY filed, accn NULLS FIRST, fact_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY fact_id = first(fact_id) OVER series AND first_val <> last_val
