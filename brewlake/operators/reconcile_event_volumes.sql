-- Runs whose current event's records_in differs from their landed bronze rows.
WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(event_timestamp_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(event_timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp_utc ELSE event_timestamp_utc || '+00:00' END AS TIMESTAMPTZ) END AS event_time FROM execution_events
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY run_id) AS events_for_run,
         row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC NULLS LAST, layer DESC NULLS LAST, stage DESC NULLS LAST, status DESC NULLS LAST, run_id DESC NULLS LAST, records_in DESC NULLS LAST, records_out DESC NULLS LAST, details DESC NULLS LAST, event_timestamp_utc DESC NULLS LAST, requested_source_mode DESC NULLS LAST, source_type DESC NULLS LAST, fallback_used DESC NULLS LAST, fallback_reason DESC NULLS LAST, source_api_base_url DESC NULLS LAST, sample_file DESC NULLS LAST, pages_requested DESC NULLS LAST, pages_with_data DESC NULLS LAST, records_fetched DESC NULLS LAST) AS rn
  FROM timed
), cur AS (
  SELECT layer, stage, status, run_id, records_in, records_out, details, event_timestamp_utc, requested_source_mode, source_type, fallback_used, fallback_reason, source_api_base_url, sample_file, pages_requested, pages_with_data, records_fetched, event_time, CAST(events_for_run AS BIGINT) AS events_for_run FROM ranked WHERE rn = 1
), landed AS (
  SELECT run_id, count(*) AS n FROM bronze_records GROUP BY run_id
), runs AS (
  SELECT run_id FROM landed UNION SELECT run_id FROM cur
)
SELECT runs.run_id, CAST(coalesce(landed.n, 0) AS BIGINT) AS bronze_rows, cur.records_in,
       CAST(coalesce(landed.n, 0) - cur.records_in AS BIGINT) AS difference
FROM runs
LEFT JOIN landed ON runs.run_id IS NOT DISTINCT FROM landed.run_id
LEFT JOIN cur ON runs.run_id IS NOT DISTINCT FROM cur.run_id
WHERE cur.records_in IS NULL OR coalesce(landed.n, 0) <> cur.records_in
