-- Gold counts of runs that received a bronze row after their stored gold was generated.
WITH landed AS (
  SELECT run_id, max(CASE WHEN regexp_full_match(ingested_at_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(ingested_at_utc, '(Z|[+-]\d{2}:\d{2})$') THEN ingested_at_utc ELSE ingested_at_utc || '+00:00' END AS TIMESTAMPTZ) END) AS landed
  FROM bronze_records GROUP BY run_id
), stale AS (
  SELECT run_id FROM landed JOIN (SELECT run_id, min(generated_at_utc) AS built FROM gold_snapshots GROUP BY run_id) USING (run_id)
  WHERE landed > built
), parsed AS (
  SELECT *,
         CASE WHEN CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' END
              THEN raw_payload::JSON END AS j
  FROM bronze_records WHERE run_id IN (SELECT run_id FROM stale)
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
