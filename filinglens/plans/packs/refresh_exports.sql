-- uses: earlier_comps, current_comps
SELECT target, ticker,
       CASE WHEN earlier.target IS NULL THEN 'added' WHEN today.target IS NULL THEN 'dropped' ELSE 'kept' END AS membership,
       earlier.price AS old_price, today.price AS new_price,
       earlier.ttm_ebitda AS old_ttm_ebitda, today.ttm_ebitda AS new_ttm_ebitda,
       earlier.ev_ebitda AS old_ev_ebitda, today.ev_ebitda AS new_ev_ebitda
FROM earlier_comps earlier FULL JOIN current_comps today USING (target, ticker)
