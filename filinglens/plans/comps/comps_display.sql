-- uses: comps_table
-- A tie is judged on the number as it is written, so 2.0005 goes to 2.0 whatever its binary value.
SELECT request_id, peer_pos, ticker, shown[1] AS price, shown[2] AS market_cap, shown[3] AS ev,
       shown[4] AS ttm_revenue, shown[5] AS ttm_ebitda, shown[6] AS ev_revenue, shown[7] AS ev_ebitda
FROM (
    SELECT *, [CASE WHEN regexp_matches(figure::TEXT, '\.\d\d[02468]5$') THEN (figure::TEXT)[:-2]::DOUBLE
                    WHEN regexp_matches(figure::TEXT, '\.\d\d[13579]5$') THEN round(figure + sign(figure) / 1e4, 3)
                    ELSE printf('%.3f', figure)::DOUBLE END + 0.0
               FOR figure IN [price, market_cap, ev, ttm_revenue, ttm_ebitda, ev_revenue, ev_ebitda]] AS shown
    FROM comps_table
)
