-- Per landed run: distinct non-empty payload ids, and how many are new, dropped and
-- retained compared with the previous landed run of the same stage (that of the run's
-- current event); runs without an event are compared with nothing.
WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(event_timestamp_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(event_timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp_utc ELSE event_timestamp_utc || '+00:00' END AS TIMESTAMPTZ) END AS event_time FROM execution_events
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY run_id) AS events_for_run,
         row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC NULLS LAST, layer DESC NULLS LAST, stage DESC NULLS LAST, status DESC NULLS LAST, run_id DESC NULLS LAST, records_in DESC NULLS LAST, records_out DESC NULLS LAST, details DESC NULLS LAST, event_timestamp_utc DESC NULLS LAST, requested_source_mode DESC NULLS LAST, source_type DESC NULLS LAST, fallback_used DESC NULLS LAST, fallback_reason DESC NULLS LAST, source_api_base_url DESC NULLS LAST, sample_file DESC NULLS LAST, pages_requested DESC NULLS LAST, pages_with_data DESC NULLS LAST, records_fetched DESC NULLS LAST) AS rn
  FROM timed
), cur AS (
  SELECT layer, stage, status, run_id, records_in, records_out, details, event_timestamp_utc, requested_source_mode, source_type, fallback_used, fallback_reason, source_api_base_url, sample_file, pages_requested, pages_with_data, records_fetched, event_time, CAST(events_for_run AS BIGINT) AS events_for_run FROM ranked WHERE rn = 1
), parsed AS (
  SELECT run_id, CASE WHEN CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' END THEN raw_payload::JSON END AS j
  FROM bronze_records
), pairs AS (
  SELECT DISTINCT run_id, json_extract_string(j, '$.id') AS k FROM parsed
  WHERE json_extract_string(j, '$.id') IS NOT NULL AND json_extract_string(j, '$.id') <> ''
), starts AS (
  SELECT run_id, min(CASE WHEN regexp_full_match(ingested_at_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(ingested_at_utc, '(Z|[+-]\d{2}:\d{2})$') THEN ingested_at_utc ELSE ingested_at_utc || '+00:00' END AS TIMESTAMPTZ) END) AS run_start FROM bronze_records GROUP BY run_id
), chain AS (
  SELECT s.run_id, c.stage, CASE WHEN c.stage IS NOT NULL THEN
           lag(s.run_id) OVER (PARTITION BY c.stage ORDER BY (run_start IS NULL), run_start, s.run_id) END AS previous_run_id
  FROM starts s LEFT JOIN cur c ON c.run_id = s.run_id
), counted AS (
  SELECT c.*, (SELECT count(*) FROM pairs x WHERE x.run_id = c.run_id) AS breweries,
         (SELECT count(*) FROM pairs x WHERE x.run_id = c.previous_run_id) AS earlier,
         (SELECT count(*) FROM pairs x JOIN pairs y ON y.k = x.k WHERE x.run_id = c.run_id AND y.run_id = c.previous_run_id) AS retained
  FROM chain c
)
SELECT run_id, stage, previous_run_id, CAST(breweries AS BIGINT) AS breweries,
       CASE WHEN previous_run_id IS NOT NULL THEN CAST(breweries - retained AS BIGINT) END AS new_breweries,
       CASE WHEN previous_run_id IS NOT NULL THEN CAST(earlier - retained AS BIGINT) END AS dropped_breweries,
       CASE WHEN previous_run_id IS NOT NULL THEN CAST(retained AS BIGINT) END AS retained_breweries
FROM counted
