-- Per stage, longest sequences of failed runs without a success between them (current
-- events whose time parses), the next success, and the critical checks that failed.
WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(event_timestamp_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(event_timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp_utc ELSE event_timestamp_utc || '+00:00' END AS TIMESTAMPTZ) END AS event_time FROM execution_events
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY run_id) AS events_for_run,
         row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC NULLS LAST, layer DESC NULLS LAST, stage DESC NULLS LAST, status DESC NULLS LAST, run_id DESC NULLS LAST, records_in DESC NULLS LAST, records_out DESC NULLS LAST, details DESC NULLS LAST, event_timestamp_utc DESC NULLS LAST, requested_source_mode DESC NULLS LAST, source_type DESC NULLS LAST, fallback_used DESC NULLS LAST, fallback_reason DESC NULLS LAST, source_api_base_url DESC NULLS LAST, sample_file DESC NULLS LAST, pages_requested DESC NULLS LAST, pages_with_data DESC NULLS LAST, records_fetched DESC NULLS LAST) AS rn
  FROM timed
), cur AS (
  SELECT layer, stage, status, run_id, records_in, records_out, details, event_timestamp_utc, requested_source_mode, source_type, fallback_used, fallback_reason, source_api_base_url, sample_file, pages_requested, pages_with_data, records_fetched, event_time, CAST(events_for_run AS BIGINT) AS events_for_run FROM ranked WHERE rn = 1
), runs AS (
  SELECT stage, run_id, event_time, lower(status) AS status FROM cur WHERE event_time IS NOT NULL AND lower(status) IN ('failed', 'success')
), placed AS (
  SELECT *, (SELECT min((s.event_time, s.run_id)) FROM runs s
             WHERE s.stage = r.stage AND s.status = 'success' AND (s.event_time, s.run_id) > (r.event_time, r.run_id)) AS ended
  FROM runs r WHERE status = 'failed'
), failing AS (
  SELECT DISTINCT run_id, check_name FROM quality_results WHERE status = 'fail' AND check_name IN ('required_fields', 'duplicate_primary_keys')
), incidents AS (
  SELECT stage, ended, min((event_time, run_id)) AS opened, count(*) AS failed_runs, list(run_id) AS run_ids FROM placed GROUP BY stage, ended
)
SELECT stage, opened[2] AS first_run_id, opened[1] AS opened_at, CAST(failed_runs AS BIGINT) AS failed_runs,
       ended[1] AS resolved_at, ended[2] AS resolved_run_id,
       (epoch_us(ended[1]) - epoch_us(opened[1])) / 60000000.0 AS minutes_to_recover,
       coalesce((SELECT string_agg(DISTINCT check_name, ', ' ORDER BY check_name) FROM failing WHERE list_contains(run_ids, failing.run_id)), '') AS failed_checks
FROM incidents
