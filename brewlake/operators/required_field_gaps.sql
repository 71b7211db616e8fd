-- Per run and required field: rows whose payload field is absent, null or ''.
WITH p AS (SELECT run_id, CASE WHEN CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' END THEN raw_payload::JSON END AS j FROM bronze_records),
g AS (
  SELECT run_id,
         count(*) FILTER (WHERE coalesce(json_extract_string(j, '$.id'), '') = '') AS brewery_id,
         count(*) FILTER (WHERE coalesce(json_extract_string(j, '$.name'), '') = '') AS name,
         count(*) FILTER (WHERE coalesce(json_extract_string(j, '$.brewery_type'), '') = '') AS brewery_type,
         count(*) FILTER (WHERE coalesce(json_extract_string(j, '$.city'), '') = '') AS city,
         count(*) FILTER (WHERE coalesce(json_extract_string(j, '$.country'), '') = '') AS country
  FROM p GROUP BY run_id
)
SELECT run_id, field, CAST(gaps AS BIGINT) AS gaps
FROM g UNPIVOT (gaps FOR field IN (brewery_id, name, brewery_type, city, country))
