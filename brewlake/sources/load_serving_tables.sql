-- Row counts of the serving tables, loaded from the fallback root.
SELECT 'gold' AS "table", true AS from_fallback, CAST(count(*) AS BIGINT) AS rows FROM gold_snapshots
UNION ALL SELECT 'quality', true, CAST(count(*) AS BIGINT) FROM quality_results
UNION ALL SELECT 'events', true, CAST(count(*) AS BIGINT) FROM execution_events
