-- uses: comps_table
SELECT request_id, ticker AS target, ttm_ebitda AS ebitda,
       ebitda * 10 AS entry_ev, ebitda * 5 AS entry_debt, entry_ev - entry_debt AS entry_equity,
       ebitda * pow(1.06, 5) AS exit_ebitda, exit_ebitda * 10 AS exit_ev,
       entry_debt * pow(0.9, 5) AS exit_debt, exit_ev - exit_debt AS exit_equity,
       exit_equity / nullif(entry_equity, 0) AS moic, CASE WHEN moic >= 0 THEN pow(moic, 1 / 5) - 1 END AS irr
FROM comps_table
WHERE peer_pos = 0
