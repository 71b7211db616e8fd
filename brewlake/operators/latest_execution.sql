-- The newest event as display text; placeholders when there is none.
WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(event_timestamp_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(event_timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp_utc ELSE event_timestamp_utc || '+00:00' END AS TIMESTAMPTZ) END AS event_time FROM execution_events
), newest AS (
  SELECT * FROM timed ORDER BY event_time DESC NULLS LAST, run_id DESC NULLS LAST, layer DESC NULLS LAST, stage DESC NULLS LAST, status DESC NULLS LAST, run_id DESC NULLS LAST, records_in DESC NULLS LAST, records_out DESC NULLS LAST, details DESC NULLS LAST, event_timestamp_utc DESC NULLS LAST, requested_source_mode DESC NULLS LAST, source_type DESC NULLS LAST, fallback_used DESC NULLS LAST, fallback_reason DESC NULLS LAST, source_api_base_url DESC NULLS LAST, sample_file DESC NULLS LAST, pages_requested DESC NULLS LAST, pages_with_data DESC NULLS LAST, records_fetched DESC NULLS LAST LIMIT 1
), one AS (SELECT 1 AS k)
SELECT coalesce(n.stage, 'n/a') AS stage,
       coalesce(upper(substr(n.status, 1, 1)) || lower(substr(n.status, 2)), 'n/a') AS status,
       coalesce(CAST(n.records_in AS VARCHAR), 'n/a') AS records_in,
       coalesce(CAST(n.records_out AS VARCHAR), 'n/a') AS records_out,
       CASE WHEN n.run_id IS NULL AND n.layer IS NULL THEN 'No execution event was found.' ELSE coalesce(n.details, 'n/a') END AS details,
       coalesce(strftime(timezone('UTC', n.event_time), '%Y-%m-%d %H:%M UTC'), 'n/a') AS timestamp,
       coalesce(n.source_type, 'n/a') AS source_type,
       CASE WHEN n.fallback_used THEN 'yes' ELSE 'no' END AS fallback_used,
       coalesce(n.fallback_reason, '') AS fallback_reason,
       coalesce(CAST(n.pages_requested AS VARCHAR), 'n/a') AS pages_requested,
       coalesce(CAST(n.records_fetched AS VARCHAR), 'n/a') AS records_fetched
FROM one LEFT JOIN newest n ON true
