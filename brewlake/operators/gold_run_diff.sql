-- Group-by-group changes between each stage's consecutive gold runs.
WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(event_timestamp_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(event_timestamp_utc, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp_utc ELSE event_timestamp_utc || '+00:00' END AS TIMESTAMPTZ) END AS event_time FROM execution_events
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY run_id) AS events_for_run,
         row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC NULLS LAST, layer DESC NULLS LAST, stage DESC NULLS LAST, status DESC NULLS LAST, run_id DESC NULLS LAST, records_in DESC NULLS LAST, records_out DESC NULLS LAST, details DESC NULLS LAST, event_timestamp_utc DESC NULLS LAST, requested_source_mode DESC NULLS LAST, source_type DESC NULLS LAST, fallback_used DESC NULLS LAST, fallback_reason DESC NULLS LAST, source_api_base_url DESC NULLS LAST, sample_file DESC NULLS LAST, pages_requested DESC NULLS LAST, pages_with_data DESC NULLS LAST, records_fetched DESC NULLS LAST) AS rn
  FROM timed
), cur AS (
  SELECT layer, stage, status, run_id, records_in, records_out, details, event_timestamp_utc, requested_source_mode, source_type, fallback_used, fallback_reason, source_api_base_url, sample_file, pages_requested, pages_with_data, records_fetched, event_time, CAST(events_for_run AS BIGINT) AS events_for_run FROM ranked WHERE rn = 1
), runs AS (
  SELECT g.run_id, cur.stage, max(g.generated_at_utc) AS gmax
  FROM gold_snapshots g JOIN cur ON g.run_id = cur.run_id GROUP BY g.run_id, cur.stage
), chain AS (
  SELECT stage, run_id, lag(run_id) OVER (PARTITION BY stage ORDER BY gmax, run_id) AS previous_run_id FROM runs
), counts AS (
  SELECT run_id, brewery_type, country, state_province, sum(brewery_count) AS c
  FROM gold_snapshots GROUP BY run_id, brewery_type, country, state_province
), both_sides AS (
  SELECT chain.stage, chain.run_id, chain.previous_run_id, counts.brewery_type, counts.country, counts.state_province,
         0 AS prev_c, counts.c AS cur_c
  FROM chain JOIN counts ON counts.run_id = chain.run_id WHERE chain.previous_run_id IS NOT NULL
  UNION ALL
  SELECT chain.stage, chain.run_id, chain.previous_run_id, counts.brewery_type, counts.country, counts.state_province,
         counts.c, 0
  FROM chain JOIN counts ON counts.run_id = chain.previous_run_id WHERE chain.previous_run_id IS NOT NULL
), summed AS (
  SELECT stage, run_id, previous_run_id, brewery_type, country, state_province,
         CAST(sum(prev_c) AS BIGINT) AS previous_count, CAST(sum(cur_c) AS BIGINT) AS current_count
  FROM both_sides GROUP BY ALL
)
SELECT *, current_count - previous_count AS delta FROM summed WHERE current_count <> previous_count
