-- Per brewery, its sources and the least number of runs that one of them has made since
-- it last delivered the brewery; delisted from three on.
WITH starts AS (
  SELECT run_id, min(CASE WHEN regexp_full_match(ingested_at_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(ingested_at_utc, '(Z|[+-]\d{2}:\d{2})$') THEN ingested_at_utc ELSE ingested_at_utc || '+00:00' END AS TIMESTAMPTZ) END) AS run_start FROM bronze_records GROUP BY run_id
), runs AS (
  SELECT source_ref, run_id, row_number() OVER (PARTITION BY source_ref ORDER BY (run_start IS NULL) DESC, run_start DESC, run_id DESC) - 1 AS since
  FROM (SELECT DISTINCT source_ref, run_id FROM bronze_records) JOIN starts USING (run_id)
), delivered AS (
  SELECT source_ref, run_id, json_extract_string(CASE WHEN CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' END THEN raw_payload::JSON END, '$.id') AS id
  FROM bronze_records
)
SELECT id AS brewery_id, CAST(count(DISTINCT source_ref) AS BIGINT) AS sources, CAST(min(since) AS BIGINT) AS missed_runs, min(since) >= 3 AS delisted
FROM delivered JOIN runs USING (source_ref, run_id)
WHERE id <> ''
GROUP BY id
