-- Breweries of the current silver table (one row per non-empty id, latest
-- version winning) per country and per country and state.
WITH cur AS (
  WITH parsed AS (
    SELECT *, CASE WHEN CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' END THEN raw_payload::JSON END AS j FROM bronze_records
  ), starts AS (
    SELECT run_id, min(CASE WHEN regexp_full_match(ingested_at_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(ingested_at_utc, '(Z|[+-]\d{2}:\d{2})$') THEN ingested_at_utc ELSE ingested_at_utc || '+00:00' END AS TIMESTAMPTZ) END) AS run_start FROM bronze_records GROUP BY run_id
  ), ranked AS (
    SELECT p.*, row_number() OVER (
             PARTITION BY json_extract_string(p.j, '$.id')
             ORDER BY (s.run_start IS NULL) DESC, s.run_start DESC, p.run_id DESC, p.source_ref DESC,
                      p.ingest_seq DESC, p.raw_payload DESC) AS rn
    FROM parsed p JOIN starts s ON p.run_id = s.run_id
    WHERE json_extract_string(p.j, '$.id') IS NOT NULL AND json_extract_string(p.j, '$.id') <> ''
  )
  SELECT json_extract_string(j, '$.id') AS brewery_id,
         json_extract_string(j, '$.name') AS name,
         json_extract_string(j, '$.brewery_type') AS brewery_type,
         json_extract_string(j, '$.city') AS city,
         coalesce(json_extract_string(j, '$.state_province'), 'unknown') AS state_province,
         coalesce(json_extract_string(j, '$.country'), 'unknown') AS country,
         json_extract_string(j, '$.postal_code') AS postal_code,
         json_extract_string(j, '$.street') AS street,
         json_extract_string(j, '$.website_url') AS website_url,
         json_extract_string(j, '$.phone') AS phone,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.longitude'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.longitude') AS DOUBLE) END AS longitude,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.latitude'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.latitude') AS DOUBLE) END AS latitude,
         landing_date,
         run_id
  FROM ranked
  WHERE rn = 1
)
SELECT CASE WHEN GROUPING(state_province) = 1 THEN 'country' ELSE 'country_state' END AS grain,
       country, state_province, CAST(count(brewery_id) AS BIGINT) AS brewery_count
FROM cur
GROUP BY GROUPING SETS ((country), (country, state_province))
