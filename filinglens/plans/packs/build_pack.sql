-- uses: refreshed_headlines, target_additions
SELECT target, cik, request_id, (SELECT count(*) FROM target_additions a WHERE a.cik = h.cik) AS n_added,
       * EXCLUDE (target, cik, request_id, n_incomplete)
FROM refreshed_headlines h
WHERE cik IS NOT NULL
