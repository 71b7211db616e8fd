-- All events newest first; position = 1 + rows with a strictly later time, nulls last.
WITH timed AS (SELECT *, CASE WHEN regexp_full_match(event_timestamp_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(event_timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp_utc ELSE event_timestamp_utc || '+00:00' END AS TIMESTAMPTZ) END AS event_time FROM execution_events)
SELECT CAST(rank() OVER (ORDER BY event_time DESC NULLS LAST) AS BIGINT) AS position,
       stage,
       CASE WHEN status = 'success' THEN 'Success' WHEN status = 'failed' THEN 'Failed' ELSE status END AS status,
       run_id, records_in, records_out, details, event_time, source_type,
       CASE WHEN fallback_used THEN 'yes' WHEN NOT fallback_used THEN 'no' END AS fallback_used,
       fallback_reason, pages_requested, records_fetched
FROM timed
