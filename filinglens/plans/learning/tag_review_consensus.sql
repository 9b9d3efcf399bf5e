-- uses: default_mapping
SELECT taxonomy, tag, n_votes, consensus, coalesce(NOT list_contains(coalesce(lines, ['none']), consensus), false) AS contradicts_mapping
FROM (
    SELECT taxonomy, tag, sum(n)::BIGINT AS n_votes, CASE WHEN 2 * max(n) > sum(n) THEN arg_max(vote, n) END AS consensus
    FROM (
        SELECT taxonomy, tag, lower(trim(verdict)) AS vote,
               count(*) FILTER (WHERE lower(trim(verdict)) IN (SELECT line_name FROM default_mapping UNION SELECT 'none')) AS n
        FROM tag_reviews
        GROUP BY ALL
    )
    GROUP BY ALL
)
LEFT JOIN (SELECT taxonomy, tag, list(line_name) AS lines FROM default_mapping GROUP BY ALL) USING (taxonomy, tag)
