-- The facts of annual and quarterly reports and their amendments.
SELECT *,
       CASE WHEN form LIKE '10-Q%' THEN 'Q' ELSE 'FY' END AS period_type,
       form LIKE '%/A' AS amends,
       coalesce(list_position(['USD', 'USD/shares', 'shares'], unit), 4) AS unit_rank
FROM facts
WHERE form IN ('10-K', '20-F', '40-F', '10-Q', '10-K/A', '20-F/A', '40-F/A', '10-Q/A')
