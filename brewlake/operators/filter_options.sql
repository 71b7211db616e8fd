-- Distinct non-null types and states, ranked by code point within each.
WITH v AS (
  SELECT DISTINCT 'brewery_type' AS dimension, brewery_type AS value FROM gold_snapshots WHERE brewery_type IS NOT NULL
  UNION
  SELECT DISTINCT 'state_province', state_province FROM gold_snapshots WHERE state_province IS NOT NULL
)
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS BIGINT) AS position
FROM v
