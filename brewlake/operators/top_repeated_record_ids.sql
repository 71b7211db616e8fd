-- Keys on the most bronze rows: every key with fewer than 10 keys above it.
WITH k AS (
  SELECT record_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT run_id) AS BIGINT) AS runs
  FROM bronze_records WHERE record_id <> '' GROUP BY record_id
), r AS (
  SELECT *, CAST(rank() OVER (ORDER BY rows DESC) AS BIGINT) AS position FROM k
)
SELECT record_id, rows, runs, position FROM r WHERE position <= 10
