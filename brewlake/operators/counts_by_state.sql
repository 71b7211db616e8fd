-- Summed counts per run and non-null state name; position 1 = smallest.
SELECT run_id, state_province, brewery_count,
       CAST(rank() OVER (PARTITION BY run_id ORDER BY brewery_count ASC) AS BIGINT) AS position
FROM (SELECT run_id, state_province, CAST(sum(brewery_count) AS BIGINT) AS brewery_count
      FROM gold_snapshots WHERE state_province IS NOT NULL GROUP BY run_id, state_province)
