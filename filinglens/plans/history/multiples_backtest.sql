-- uses: multiples_history, normalize_quotes
WITH closes AS (
    SELECT cik, date_trunc('month', m.fetched_at)::DATE AS month_start, price, m.ev, m.ttm_ebitda, ev_ebitda
    FROM multiples_history m JOIN normalize_quotes USING (quote_id)
    WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY cik, month_start ORDER BY m.fetched_at DESC, quote_id DESC) = 1
),
members AS (
    SELECT c.month_start, c.ev_ebitda, later.price / c.price AS gross_return,
           avg(later.price / c.price) OVER month AS market,
           (5 * (row_number() OVER (month ORDER BY c.ev_ebitda, c.cik) - 1) // count(*) OVER month + 1)::INTEGER AS quintile
    FROM closes c LEFT JOIN closes later ON later.cik = c.cik AND later.month_start = c.month_start + INTERVAL 1 MONTH
    WHERE c.ev > 0 AND c.ttm_ebitda > 0
    WINDOW month AS (PARTITION BY c.month_start)
)
SELECT month_start, quintile, count(*) AS n_companies, count(gross_return) AS n_returns,
       median(ev_ebitda) AS median_multiple, avg(gross_return) AS mean_gross_return,
       avg(gross_return) / max(market) AS relative_return
FROM members
GROUP BY ALL
