-- Slots from 2024-03-01 to 2024-06-01 with no run (medium) or no successful run (high).
WITH slots AS (
  SELECT s.stage, s.cadence_minutes, s.active_from, k,
         s.active_from + k * to_minutes(CAST(s.cadence_minutes AS BIGINT)) AS slot_start
  FROM pipeline_schedules s,
       range(0, CAST(ceil((epoch_us(TIMESTAMPTZ '2024-06-01 00:00:00+00') - epoch_us(s.active_from)) / (s.cadence_minutes * 60000000.0)) AS BIGINT) + 1) AS r(k)
  WHERE s.cadence_minutes > 0
), kept AS (
  SELECT slots.* FROM slots JOIN pipeline_schedules s ON slots.stage = s.stage
  WHERE slot_start >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND slot_start < TIMESTAMPTZ '2024-06-01 00:00:00+00'
    AND (s.active_to IS NULL OR slot_start < s.active_to)
), ev AS (
  SELECT stage, run_id, status, CASE WHEN regexp_full_match(event_timestamp_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(event_timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp_utc ELSE event_timestamp_utc || '+00:00' END AS TIMESTAMPTZ) END AS t FROM execution_events
), act AS (
  SELECT kept.stage, kept.k, kept.slot_start, kept.cadence_minutes,
         count(ev.t) AS events,
         count(ev.t) FILTER (WHERE lower(ev.status) = 'success') AS successes,
         max(ev.run_id) AS run_id
  FROM kept LEFT JOIN ev
    ON ev.stage = kept.stage AND ev.t >= kept.slot_start
   AND ev.t < kept.slot_start + to_minutes(CAST(kept.cadence_minutes AS BIGINT))
  GROUP BY kept.stage, kept.k, kept.slot_start, kept.cadence_minutes
)
SELECT CASE WHEN events = 0 THEN 'missing_run' ELSE 'no_successful_run' END AS alert,
       CASE WHEN events = 0 THEN 'medium' ELSE 'high' END AS severity,
       run_id, stage AS subject, CAST(events AS DOUBLE) AS observed, 1::DOUBLE AS threshold,
       slot_start AS event_time
FROM act WHERE events = 0 OR successes = 0
