-- Summed counts per run and non-null type; position 1 = largest (ties share).
SELECT run_id, brewery_type, brewery_count,
       CAST(rank() OVER (PARTITION BY run_id ORDER BY brewery_count DESC) AS BIGINT) AS position
FROM (SELECT run_id, brewery_type, CAST(sum(brewery_count) AS BIGINT) AS brewery_count
      FROM gold_snapshots WHERE brewery_type IS NOT NULL GROUP BY run_id, brewery_type)
