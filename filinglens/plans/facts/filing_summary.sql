-- One row per filing.
SELECT cik, accn, min(form) AS form, min(filed) AS filed, max(period_end) AS period_end,
       (min(filed) - max(period_end))::INT AS lag_days, count(*) AS n_facts,
       count(DISTINCT (taxonomy, tag)) AS n_tags, count(*) FILTER (period_end < last_end) AS n_comparatives
FROM (SELECT *, max(period_end) OVER (PARTITION BY cik, accn) AS last_end FROM facts WHERE accn IS NOT NULL)
GROUP BY cik, accn
