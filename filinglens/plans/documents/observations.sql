-- Every delivered observation, typed, with the reason why it cannot be stored if there is one.
WITH taxonomies AS (
    SELECT delivery_id, cik, fetched_at,
           unnest(json_keys(body)) AS taxonomy, unnest(json_extract(body, '$.*')) AS tags
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload -> '$.facts' END AS body FROM fact_documents)
), tags AS (
    SELECT * EXCLUDE (tags), unnest(json_keys(tags)) AS tag, unnest(json_extract(tags, '$.*')) AS concept
    FROM taxonomies
), units AS (
    SELECT * EXCLUDE (concept),
           unnest(json_keys(concept, '$.units')) AS unit, unnest(json_extract(concept, '$.units.*')) AS items
    FROM tags
), items AS (
    SELECT * EXCLUDE (items), generate_subscripts(items::JSON[], 1) - 1 AS position, unnest(items::JSON[]) AS item
    FROM units
), raw AS (
    SELECT * EXCLUDE (item),
           item ->> 'start' AS raw_start, item ->> 'end' AS raw_end, item ->> 'filed' AS raw_filed,
           item ->> 'val' AS raw_val, item ->> 'fy' AS raw_fy,
           item ->> 'fp' AS fp, item ->> 'form' AS form, item ->> 'accn' AS accn, item ->> 'frame' AS frame
    FROM items
), typed AS (
    SELECT *, position::INT AS obs_pos,
           CASE WHEN try_cast(raw_start AS DATE)::TEXT = raw_start THEN try_cast(raw_start AS DATE) END AS period_start,
           CASE WHEN try_cast(raw_end AS DATE)::TEXT = raw_end THEN try_cast(raw_end AS DATE) END AS period_end,
           CASE WHEN try_cast(raw_filed AS DATE)::TEXT = raw_filed THEN try_cast(raw_filed AS DATE) END AS filed,
           CASE WHEN regexp_full_match(raw_fy, '-?\d{1,9}') THEN try_cast(raw_fy AS INT) END AS fy,
           CASE WHEN regexp_full_match(raw_val, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(raw_val AS DOUBLE)) THEN try_cast(raw_val AS DOUBLE) END AS val
    FROM raw
)
SELECT delivery_id, cik, taxonomy, tag, unit, obs_pos, period_start, period_end,
       fy, fp, form, filed, accn, frame, val, fetched_at,
       CASE WHEN raw_end IS NULL OR raw_end = '' THEN 'missing_end'
            WHEN period_end IS NULL OR (raw_start <> '' AND period_start IS NULL)
                 OR (raw_filed <> '' AND filed IS NULL) THEN 'bad_date'
            WHEN (raw_val IS NULL) <> (val IS NULL) OR (raw_fy IS NULL) <> (fy IS NULL) THEN 'bad_number'
            WHEN length(tag) > 128 OR greatest(length(fp), length(form)) > 16
                 OR greatest(length(taxonomy), length(unit), length(accn), length(frame)) > 32 THEN 'too_long'
       END AS reason
FROM typed
