-- Distinct non-null payload ids per run and (type, country, state) of silver,
-- stamped with the fixed clock 2024-06-01T00:00:00Z.
WITH parsed AS (
  SELECT *,
         CASE WHEN CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' END
              THEN raw_payload::JSON END AS j
  FROM bronze_records
), silver AS (
  SELECT DISTINCT run_id,
         json_extract_string(j, '$.id') AS brewery_id,
         first(json_extract_string(j, '$.brewery_type') ORDER BY source_ref DESC, ingest_seq DESC, raw_payload DESC) AS brewery_type,
         first(coalesce(json_extract_string(j, '$.country'), 'unknown') ORDER BY source_ref DESC, ingest_seq DESC, raw_payload DESC) AS country,
         first(coalesce(json_extract_string(j, '$.state_province'), 'unknown') ORDER BY source_ref DESC, ingest_seq DESC, raw_payload DESC) AS state_province
  FROM parsed
  GROUP BY run_id, json_extract_string(j, '$.id')
)
SELECT brewery_type, country, state_province,
       CAST(count(brewery_id) AS BIGINT) AS brewery_count,
       run_id,
       TIMESTAMPTZ '2024-06-01 00:00:00+00' AS generated_at_utc
FROM silver
GROUP BY run_id, brewery_type, country, state_province
