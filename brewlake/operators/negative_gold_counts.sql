-- Per gold run: all rows, negative and zero counts, and a status.
SELECT run_id,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE brewery_count < 0) AS BIGINT) AS negative_rows,
       CAST(count(*) FILTER (WHERE brewery_count = 0) AS BIGINT) AS zero_rows,
       CASE WHEN count(*) FILTER (WHERE brewery_count < 0) > 0 THEN 'fail' ELSE 'pass' END AS status
FROM gold_snapshots
GROUP BY run_id
