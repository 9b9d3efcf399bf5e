-- uses: mapping_table, custom_statement_lines, statement_lines
WITH redefined AS (
    SELECT DISTINCT mapping_name, line_name FROM mapping_table
), compared AS (
    SELECT mapping_name, line_name, cik, c.val AS new_val, d.val AS old_val
    FROM custom_statement_lines c
    FULL JOIN (FROM statement_lines JOIN redefined USING (line_name)) d
        USING (mapping_name, line_name, cik, period_type, period_end)
)
SELECT mapping_name, line_name,
       count(new_val) FILTER (old_val IS NULL) AS n_gained,
       count(old_val) FILTER (new_val IS NULL) AS n_lost,
       count(*) FILTER (new_val <> old_val) AS n_changed,
       count(*) FILTER (new_val = old_val) AS n_same,
       count(DISTINCT cik) FILTER (new_val IS DISTINCT FROM old_val) AS n_companies
FROM redefined LEFT JOIN compared USING (mapping_name, line_name)
GROUP BY mapping_name, line_name
