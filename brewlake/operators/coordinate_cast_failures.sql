-- Per run: silver rows and coordinate cells that are missing, unparseable,
-- or parsed but out of range, judged on the survivor's payload.
WITH parsed AS (
  SELECT *, CASE WHEN CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' END THEN raw_payload::JSON END AS j FROM bronze_records
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, json_extract_string(j, '$.id')
                               ORDER BY source_ref DESC, ingest_seq DESC, raw_payload DESC) AS rn
  FROM parsed
), s AS (
  SELECT run_id, json_extract_string(j, '$.longitude') AS lon, json_extract_string(j, '$.latitude') AS lat FROM ranked WHERE rn = 1
)
SELECT run_id,
       CAST(count(*) AS BIGINT) AS silver_rows,
       CAST(sum((lon IS NULL)::INT + (lat IS NULL)::INT) AS BIGINT) AS missing,
       CAST(sum((lon IS NOT NULL AND NOT regexp_full_match(lon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))::INT
              + (lat IS NOT NULL AND NOT regexp_full_match(lat, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))::INT) AS BIGINT) AS unparseable,
       CAST(sum(coalesce(regexp_full_match(lon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(TRY_CAST(lon AS DOUBLE)) > 180, false)::INT
              + coalesce(regexp_full_match(lat, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(TRY_CAST(lat AS DOUBLE)) > 90, false)::INT) AS BIGINT) AS out_of_range
FROM s
GROUP BY run_id
