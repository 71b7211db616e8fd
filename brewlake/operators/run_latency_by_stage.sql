-- Per stage: minutes from each run's first landed bronze row to its current event.
WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(event_timestamp_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(event_timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp_utc ELSE event_timestamp_utc || '+00:00' END AS TIMESTAMPTZ) END AS event_time FROM execution_events
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY run_id) AS events_for_run,
         row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC NULLS LAST, layer DESC NULLS LAST, stage DESC NULLS LAST, status DESC NULLS LAST, run_id DESC NULLS LAST, records_in DESC NULLS LAST, records_out DESC NULLS LAST, details DESC NULLS LAST, event_timestamp_utc DESC NULLS LAST, requested_source_mode DESC NULLS LAST, source_type DESC NULLS LAST, fallback_used DESC NULLS LAST, fallback_reason DESC NULLS LAST, source_api_base_url DESC NULLS LAST, sample_file DESC NULLS LAST, pages_requested DESC NULLS LAST, pages_with_data DESC NULLS LAST, records_fetched DESC NULLS LAST) AS rn
  FROM timed
), cur AS (
  SELECT layer, stage, status, run_id, records_in, records_out, details, event_timestamp_utc, requested_source_mode, source_type, fallback_used, fallback_reason, source_api_base_url, sample_file, pages_requested, pages_with_data, records_fetched, event_time, CAST(events_for_run AS BIGINT) AS events_for_run FROM ranked WHERE rn = 1
), starts AS (
  SELECT run_id, min(CASE WHEN regexp_full_match(ingested_at_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(ingested_at_utc, '(Z|[+-]\d{2}:\d{2})$') THEN ingested_at_utc ELSE ingested_at_utc || '+00:00' END AS TIMESTAMPTZ) END) AS run_start FROM bronze_records GROUP BY run_id
), lat AS (
  SELECT c.stage, c.run_id,
         CAST(epoch_us(c.event_time) - epoch_us(s.run_start) AS DOUBLE) / 60000000.0 AS m
  FROM cur c LEFT JOIN starts s ON c.run_id = s.run_id
), slowest AS (
  SELECT stage, run_id FROM (
    SELECT stage, run_id, row_number() OVER (PARTITION BY stage ORDER BY m DESC, run_id DESC) AS rn
    FROM lat WHERE m IS NOT NULL) WHERE rn = 1
)
SELECT l.stage, CAST(count(*) AS BIGINT) AS runs, CAST(count(l.m) AS BIGINT) AS timed_runs,
       min(l.m) AS min_latency_minutes, avg(l.m) AS avg_latency_minutes, max(l.m) AS max_latency_minutes,
       any_value(w.run_id) AS slowest_run_id
FROM lat l LEFT JOIN slowest w ON l.stage IS NOT DISTINCT FROM w.stage
GROUP BY l.stage
