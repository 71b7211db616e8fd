-- Per landing date, breweries known until then by (type, country, state) of their
-- greatest version landed until then.
WITH parsed AS (
  SELECT *, CASE WHEN CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' END THEN raw_payload::JSON END AS j FROM bronze_records
), starts AS (
  SELECT run_id, min(CASE WHEN regexp_full_match(ingested_at_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(ingested_at_utc, '(Z|[+-]\d{2}:\d{2})$') THEN ingested_at_utc ELSE ingested_at_utc || '+00:00' END AS TIMESTAMPTZ) END) AS run_start FROM bronze_records GROUP BY run_id
), versions AS (
  SELECT p.*, json_extract_string(j, '$.id') AS id,
         row_number() OVER (ORDER BY (run_start IS NULL), run_start, p.run_id, source_ref, ingest_seq, raw_payload) AS version
  FROM parsed p JOIN starts s ON p.run_id = s.run_id
), dates AS (
  SELECT DISTINCT landing_date AS day FROM bronze_records
), known AS (
  SELECT day, id, arg_max(j, version) AS j
  FROM dates JOIN versions ON landing_date <= day WHERE id <> '' GROUP BY day, id
)
SELECT day AS landing_date, json_extract_string(j, '$.brewery_type') AS brewery_type,
       coalesce(json_extract_string(j, '$.country'), 'unknown') AS country,
       coalesce(json_extract_string(j, '$.state_province'), 'unknown') AS state_province,
       CAST(count(*) AS BIGINT) AS brewery_count
FROM known GROUP BY ALL
