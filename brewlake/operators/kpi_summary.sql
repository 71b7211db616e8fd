-- Per run of gold or checks, with no type or state filter: totals and failed checks.
WITH runs AS (SELECT run_id FROM gold_snapshots UNION SELECT run_id FROM quality_results),
g AS (SELECT run_id, sum(brewery_count) AS total, count(DISTINCT brewery_type) AS types,
             count(DISTINCT state_province) AS states FROM gold_snapshots GROUP BY run_id),
q AS (SELECT run_id, count(*) FILTER (WHERE lower(status) = 'fail') AS failed FROM quality_results GROUP BY run_id)
SELECT runs.run_id,
       CAST(coalesce(g.total, 0) AS BIGINT) AS total_breweries,
       CAST(coalesce(g.types, 0) AS BIGINT) AS brewery_types,
       CAST(coalesce(g.states, 0) AS BIGINT) AS states,
       CAST(coalesce(q.failed, 0) AS BIGINT) AS failed_checks
FROM runs
LEFT JOIN g ON runs.run_id IS NOT DISTINCT FROM g.run_id
LEFT JOIN q ON runs.run_id IS NOT DISTINCT FROM q.run_id
