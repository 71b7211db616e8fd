-- Runs whose input volume is below half or above twice the median of the stage's previous 14 runs (7 at least).
WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(event_timestamp_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(event_timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp_utc ELSE event_timestamp_utc || '+00:00' END AS TIMESTAMPTZ) END AS event_time FROM execution_events
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY run_id) AS events_for_run,
         row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC NULLS LAST, layer DESC NULLS LAST, stage DESC NULLS LAST, status DESC NULLS LAST, run_id DESC NULLS LAST, records_in DESC NULLS LAST, records_out DESC NULLS LAST, details DESC NULLS LAST, event_timestamp_utc DESC NULLS LAST, requested_source_mode DESC NULLS LAST, source_type DESC NULLS LAST, fallback_used DESC NULLS LAST, fallback_reason DESC NULLS LAST, source_api_base_url DESC NULLS LAST, sample_file DESC NULLS LAST, pages_requested DESC NULLS LAST, pages_with_data DESC NULLS LAST, records_fetched DESC NULLS LAST) AS rn
  FROM timed
), cur AS (
  SELECT layer, stage, status, run_id, records_in, records_out, details, event_timestamp_utc, requested_source_mode, source_type, fallback_used, fallback_reason, source_api_base_url, sample_file, pages_requested, pages_with_data, records_fetched, event_time, CAST(events_for_run AS BIGINT) AS events_for_run FROM ranked WHERE rn = 1
), w AS (
  SELECT *,
         median(records_in) OVER (PARTITION BY stage ORDER BY event_time, run_id ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS base,
         count(records_in) OVER (PARTITION BY stage ORDER BY event_time, run_id ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS n
  FROM cur WHERE event_time IS NOT NULL
)
SELECT 'volume_anomaly' AS alert, 'medium' AS severity, run_id, stage AS subject,
       CAST(records_in AS DOUBLE) AS observed, CAST(base AS DOUBLE) AS threshold, event_time
FROM w
WHERE n >= 7 AND (records_in < 0.5 * base OR records_in > 2.0 * base)
