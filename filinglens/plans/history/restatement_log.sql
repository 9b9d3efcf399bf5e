-- Every fact whose value differs from the one before it in its series.
SELECT fact_id, cik, taxonomy, tag, unit, period_start, period_end, filed, accn, val,
       lag(fact_id) OVER series AS prior_fact_id, lag(val) OVER series AS prior_val,
       val - prior_val AS val_change, val_change / nullif(abs(prior_val), 0) AS relative_change,
       (filed - lag(filed) OVER series)::INT AS days_between
FROM facts
WHERE isfinite(val) AND filed IS NOT NULL
WINDOW series AS (
    PARTITION BY cik, taxonomy, tag, unit, period_start, period_end ORDER BY filed, accn NULLS FIRST, fact_id
)
QUALIFY val <> prior_val
