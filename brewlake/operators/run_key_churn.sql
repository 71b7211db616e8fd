-- Per landed run: distinct non-empty payload ids, and how many are new, dropped
-- and retained compared with the previous run (runs ordered by start, runs
-- without one last, then run id); null comparisons for the first run.
WITH parsed AS (
  SELECT run_id, CASE WHEN CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' END THEN raw_payload::JSON END AS j
  FROM bronze_records WHERE run_id IS NOT NULL
), pairs AS (
  SELECT DISTINCT run_id, json_extract_string(j, '$.id') AS k FROM parsed
  WHERE json_extract_string(j, '$.id') IS NOT NULL AND json_extract_string(j, '$.id') <> ''
), starts AS (
  SELECT run_id, min(CASE WHEN regexp_full_match(ingested_at_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(ingested_at_utc, '(Z|[+-]\d{2}:\d{2})$') THEN ingested_at_utc ELSE ingested_at_utc || '+00:00' END AS TIMESTAMPTZ) END) AS run_start FROM bronze_records WHERE run_id IS NOT NULL GROUP BY run_id
), ordered AS (
  SELECT run_id, row_number() OVER (ORDER BY (run_start IS NULL), run_start, run_id) AS position FROM starts
), chain AS (
  SELECT o.run_id, o.position, p.run_id AS previous_run_id
  FROM ordered o LEFT JOIN ordered p ON p.position = o.position - 1
), cur AS (
  SELECT run_id, count(*) AS n FROM pairs GROUP BY run_id
), fresh AS (
  SELECT c.run_id, count(*) AS n FROM chain c JOIN pairs x ON x.run_id = c.run_id
  WHERE NOT EXISTS (SELECT 1 FROM pairs y WHERE y.run_id = c.previous_run_id AND y.k = x.k)
  GROUP BY c.run_id
), dropped AS (
  SELECT c.run_id, count(*) AS n FROM chain c JOIN pairs y ON y.run_id = c.previous_run_id
  WHERE NOT EXISTS (SELECT 1 FROM pairs x WHERE x.run_id = c.run_id AND x.k = y.k)
  GROUP BY c.run_id
), kept AS (
  SELECT c.run_id, count(*) AS n FROM chain c
  JOIN pairs x ON x.run_id = c.run_id JOIN pairs y ON y.run_id = c.previous_run_id AND y.k = x.k
  GROUP BY c.run_id
)
SELECT c.run_id, CAST(c.position AS BIGINT) AS position, c.previous_run_id,
       CAST(coalesce(cur.n, 0) AS BIGINT) AS keys,
       CASE WHEN c.previous_run_id IS NOT NULL THEN CAST(coalesce(fresh.n, 0) AS BIGINT) END AS new_keys,
       CASE WHEN c.previous_run_id IS NOT NULL THEN CAST(coalesce(dropped.n, 0) AS BIGINT) END AS dropped_keys,
       CASE WHEN c.previous_run_id IS NOT NULL THEN CAST(coalesce(kept.n, 0) AS BIGINT) END AS retained_keys
FROM chain c
LEFT JOIN cur ON cur.run_id = c.run_id
LEFT JOIN fresh ON fresh.run_id = c.run_id
LEFT JOIN dropped ON dropped.run_id = c.run_id
LEFT JOIN kept ON kept.run_id = c.run_id
