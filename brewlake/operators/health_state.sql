-- Per run of events or checks: Unknown without checks, Attention if any failed.
WITH runs AS (SELECT run_id FROM execution_events UNION SELECT run_id FROM quality_results),
q AS (SELECT run_id, count(*) AS n, count(*) FILTER (WHERE lower(status) = 'fail') AS f
      FROM quality_results GROUP BY run_id)
SELECT runs.run_id,
       CASE WHEN coalesce(q.n, 0) = 0 THEN 'Unknown' WHEN q.f > 0 THEN 'Attention' ELSE 'Healthy' END AS health
FROM runs LEFT JOIN q ON runs.run_id IS NOT DISTINCT FROM q.run_id
