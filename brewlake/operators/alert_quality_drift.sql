-- Growth of missing-field or duplicate metrics from run to run within a stage.
WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(event_timestamp_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(event_timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp_utc ELSE event_timestamp_utc || '+00:00' END AS TIMESTAMPTZ) END AS event_time FROM execution_events
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY run_id) AS events_for_run,
         row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC NULLS LAST, layer DESC NULLS LAST, stage DESC NULLS LAST, status DESC NULLS LAST, run_id DESC NULLS LAST, records_in DESC NULLS LAST, records_out DESC NULLS LAST, details DESC NULLS LAST, event_timestamp_utc DESC NULLS LAST, requested_source_mode DESC NULLS LAST, source_type DESC NULLS LAST, fallback_used DESC NULLS LAST, fallback_reason DESC NULLS LAST, source_api_base_url DESC NULLS LAST, sample_file DESC NULLS LAST, pages_requested DESC NULLS LAST, pages_with_data DESC NULLS LAST, records_fetched DESC NULLS LAST) AS rn
  FROM timed
), cur AS (
  SELECT layer, stage, status, run_id, records_in, records_out, details, event_timestamp_utc, requested_source_mode, source_type, fallback_used, fallback_reason, source_api_base_url, sample_file, pages_requested, pages_with_data, records_fetched, event_time, CAST(events_for_run AS BIGINT) AS events_for_run FROM ranked WHERE rn = 1
), per_run AS (
  SELECT run_id, metric_name, max(metric_value) AS value FROM quality_results
  WHERE metric_name IN ('missing_required_fields', 'duplicate_primary_keys') GROUP BY run_id, metric_name
), run_time AS (
  SELECT run_id, min(CASE WHEN regexp_full_match(checked_at_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(checked_at_utc, '(Z|[+-]\d{2}:\d{2})$') THEN checked_at_utc ELSE checked_at_utc || '+00:00' END AS TIMESTAMPTZ) END) AS rt FROM quality_results GROUP BY run_id
), series AS (
  SELECT p.run_id, p.metric_name, p.value, r.rt, cur.stage
  FROM per_run p JOIN run_time r ON p.run_id = r.run_id JOIN cur ON p.run_id = cur.run_id
  WHERE r.rt IS NOT NULL
), fired AS (
  SELECT *, lag(value) OVER (PARTITION BY stage, metric_name ORDER BY rt, run_id) AS prev
  FROM series
), streak AS (
  SELECT *, coalesce(value - prev >= 1, false) AS fires FROM fired
), counted AS (
  SELECT *, sum(fires::INT) OVER (PARTITION BY stage, metric_name ORDER BY rt, run_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s,
         count(*) OVER (PARTITION BY stage, metric_name ORDER BY rt, run_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS c
  FROM streak
)
SELECT 'quality_drift' AS alert, CASE WHEN s = 3 AND c = 3 THEN 'medium' ELSE 'low' END AS severity,
       run_id, metric_name AS subject, CAST(value AS DOUBLE) AS observed, CAST(prev + 1 AS DOUBLE) AS threshold,
       rt AS event_time
FROM counted WHERE fires
