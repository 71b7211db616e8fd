-- One row per non-empty payload id: each field from the greatest version that has a
-- value, both coordinates from the greatest version with two decimal numbers.
WITH parsed AS (
  SELECT *, CASE WHEN CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' END THEN raw_payload::JSON END AS j FROM bronze_records
), starts AS (
  SELECT run_id, min(CASE WHEN regexp_full_match(ingested_at_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(ingested_at_utc, '(Z|[+-]\d{2}:\d{2})$') THEN ingested_at_utc ELSE ingested_at_utc || '+00:00' END AS TIMESTAMPTZ) END) AS run_start FROM bronze_records GROUP BY run_id
), versions AS (
  SELECT p.*, json_extract_string(j, '$.id') AS id,
         row_number() OVER (ORDER BY (run_start IS NULL), run_start, p.run_id, source_ref, ingest_seq, raw_payload) AS version
  FROM parsed p JOIN starts s ON p.run_id = s.run_id
)
SELECT id AS brewery_id,
       arg_max(json_extract_string(j, '$.name'), version) FILTER (WHERE json_extract_string(j, '$.name') <> '') AS name,
       arg_max(json_extract_string(j, '$.brewery_type'), version) FILTER (WHERE json_extract_string(j, '$.brewery_type') <> '') AS brewery_type,
       arg_max(json_extract_string(j, '$.city'), version) FILTER (WHERE json_extract_string(j, '$.city') <> '') AS city,
       arg_max(json_extract_string(j, '$.state_province'), version) FILTER (WHERE json_extract_string(j, '$.state_province') <> '') AS state_province,
       arg_max(json_extract_string(j, '$.country'), version) FILTER (WHERE json_extract_string(j, '$.country') <> '') AS country,
       arg_max(json_extract_string(j, '$.postal_code'), version) FILTER (WHERE json_extract_string(j, '$.postal_code') <> '') AS postal_code,
       arg_max(json_extract_string(j, '$.street'), version) FILTER (WHERE json_extract_string(j, '$.street') <> '') AS street,
       arg_max(json_extract_string(j, '$.website_url'), version) FILTER (WHERE json_extract_string(j, '$.website_url') <> '') AS website_url,
       arg_max(json_extract_string(j, '$.phone'), version) FILTER (WHERE json_extract_string(j, '$.phone') <> '') AS phone,
       arg_max(TRY_CAST(json_extract_string(j, '$.longitude') AS DOUBLE), version) FILTER (WHERE regexp_full_match(json_extract_string(j, '$.longitude'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(json_extract_string(j, '$.latitude'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS longitude,
       arg_max(TRY_CAST(json_extract_string(j, '$.latitude') AS DOUBLE), version) FILTER (WHERE regexp_full_match(json_extract_string(j, '$.longitude'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(json_extract_string(j, '$.latitude'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS latitude,
       arg_max(run_id, version) AS last_run_id
FROM versions
WHERE id <> ''
GROUP BY id
