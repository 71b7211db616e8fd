-- Silver rows per run and payload id: survivor is the greatest
-- (source_ref, ingest_seq, raw_payload); payloads that are not one JSON object
-- give all-null fields.
WITH parsed AS (
  SELECT *,
         CASE WHEN CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' END
              THEN raw_payload::JSON END AS j
  FROM bronze_records
), keyed AS (
  SELECT *, json_extract_string(j, '$.id') AS pid FROM parsed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, pid
                               ORDER BY source_ref DESC, ingest_seq DESC, raw_payload DESC) AS rn
  FROM keyed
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
       CASE WHEN regexp_full_match(json_extract_string(j, '$.longitude'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(json_extract_string(j, '$.longitude') AS DOUBLE) END AS longitude,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.latitude'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(json_extract_string(j, '$.latitude') AS DOUBLE) END AS latitude,
       landing_date,
       run_id
FROM ranked
WHERE rn = 1
