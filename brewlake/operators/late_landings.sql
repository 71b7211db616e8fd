-- Runs with rows landed more than 60 minutes after the run's first row.
WITH t AS (SELECT run_id, landing_date, CASE WHEN regexp_full_match(ingested_at_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(ingested_at_utc, '(Z|[+-]\d{2}:\d{2})$') THEN ingested_at_utc ELSE ingested_at_utc || '+00:00' END AS TIMESTAMPTZ) END AS ts FROM bronze_records),
f AS (SELECT run_id, min(ts) AS first_ingested, max(ts) AS last_ingested, min(landing_date) AS landing_date,
             count(*) AS rows FROM t GROUP BY run_id)
SELECT f.run_id, f.landing_date, CAST(f.rows AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE t.ts > f.first_ingested + INTERVAL 60 MINUTE) AS BIGINT) AS late_rows,
       f.first_ingested, f.last_ingested
FROM f JOIN t ON f.run_id = t.run_id
GROUP BY f.run_id, f.landing_date, f.rows, f.first_ingested, f.last_ingested
HAVING count(*) FILTER (WHERE t.ts > f.first_ingested + INTERVAL 60 MINUTE) > 0
