-- The units of each company's tag, and the preferred one.
SELECT cik, taxonomy, tag, list(DISTINCT unit ORDER BY unit) AS units,
       first(unit ORDER BY list_position(['USD', 'USD/shares', 'shares'], unit) NULLS LAST, unit) AS best_unit
FROM facts
GROUP BY cik, taxonomy, tag
