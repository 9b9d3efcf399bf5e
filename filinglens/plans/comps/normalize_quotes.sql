-- One typed quote per fetch.
WITH aliases AS (
    SELECT DISTINCT ON (quote_id) quote_id, upper(replace(ticker, 'ß', 'SS')) AS ticker, fetched_at,
           [[fast_info['last_price'], fast_info['lastPrice'],
             fast_info['regularMarketPrice'], fast_info['regular_market_price']],
            [fast_info['market_cap'], fast_info['marketCap']],
            [fast_info['currency'], fast_info['currencySymbol'], fast_info['currency_code']],
            [info['enterpriseValue'], fast_info['market_cap'], fast_info['marketCap']],
            [info['totalRevenue']],
            [info['ebitda']]] AS fields,
           ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS number_shape
    FROM quote_snapshots
), chosen AS (
    SELECT *, [coalesce(
               [text FOR text IN field
                IF text <> ''
                   AND (regexp_full_match(text, number_shape) AND try_cast(text AS DOUBLE) = 0) IS NOT TRUE][1],
               field[-1]
           ) FOR field IN fields] AS texts
    FROM aliases
), converted AS (
    SELECT *, [CASE WHEN regexp_full_match(text, number_shape) AND isfinite(try_cast(text AS DOUBLE))
                    THEN try_cast(text AS DOUBLE) END FOR text IN texts] AS numbers
    FROM chosen
)
SELECT quote_id, ticker, fetched_at, numbers[1] AS price, numbers[2] AS market_cap, texts[3] AS currency,
       numbers[4] AS ev, numbers[5] AS ttm_revenue, numbers[6] AS ttm_ebitda
FROM converted
