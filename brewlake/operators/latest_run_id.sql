-- The newest run id from events, else checks, else gold, else 'n/a'.
WITH c AS (
  SELECT 3 AS p, CASE WHEN regexp_full_match(event_timestamp_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(event_timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp_utc ELSE event_timestamp_utc || '+00:00' END AS TIMESTAMPTZ) END AS t, run_id FROM execution_events
  UNION ALL SELECT 2, CASE WHEN regexp_full_match(checked_at_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(checked_at_utc, '(Z|[+-]\d{2}:\d{2})$') THEN checked_at_utc ELSE checked_at_utc || '+00:00' END AS TIMESTAMPTZ) END, run_id FROM quality_results
  UNION ALL SELECT 1, generated_at_utc, run_id FROM gold_snapshots
)
SELECT coalesce((SELECT run_id FROM c ORDER BY p DESC, t DESC NULLS LAST, run_id DESC NULLS LAST LIMIT 1), 'n/a') AS run_id
