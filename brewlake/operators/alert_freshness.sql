-- Medium alert per stage active at 2024-06-01 whose newest event is older than its SLA.
WITH t AS (
  SELECT stage, run_id, CASE WHEN regexp_full_match(event_timestamp_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(event_timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp_utc ELSE event_timestamp_utc || '+00:00' END AS TIMESTAMPTZ) END AS event_time FROM execution_events
), latest AS (
  SELECT stage, arg_max(run_id, (event_time, run_id)) AS run_id, max(event_time) AS event_time
  FROM t WHERE event_time IS NOT NULL AND event_time <= TIMESTAMPTZ '2024-06-01 00:00:00+00'
  GROUP BY stage
), active AS (
  SELECT * FROM pipeline_schedules
  WHERE active_from <= TIMESTAMPTZ '2024-06-01 00:00:00+00'
    AND (active_to IS NULL OR active_to > TIMESTAMPTZ '2024-06-01 00:00:00+00')
)
SELECT 'freshness' AS alert, 'medium' AS severity, latest.run_id, active.stage AS subject,
       (epoch_us(TIMESTAMPTZ '2024-06-01 00:00:00+00') - epoch_us(latest.event_time)) / 60000000.0 AS observed,
       CAST(active.sla_minutes AS DOUBLE) AS threshold, latest.event_time
FROM active LEFT JOIN latest ON active.stage = latest.stage
WHERE latest.event_time IS NULL
   OR (epoch_us(TIMESTAMPTZ '2024-06-01 00:00:00+00') - epoch_us(latest.event_time)) / 60000000.0 > active.sla_minutes
