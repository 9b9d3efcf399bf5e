-- uses: peer_edges
WITH RECURSIVE links AS (
    SELECT src, dst FROM peer_edges INTERSECT SELECT dst, src FROM peer_edges
), reachable AS (
    SELECT cik, cik AS other FROM companies
    UNION
    SELECT cik, dst FROM reachable JOIN links ON src = other
)
SELECT cik, min(other) AS group_id, count(*) AS group_size, (SELECT count(*) FROM links WHERE src = cik) AS n_links
FROM reachable
GROUP BY cik
