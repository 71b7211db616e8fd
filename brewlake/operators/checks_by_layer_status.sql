-- Named checks per run, stored layer and display status.
SELECT run_id, layer,
       CASE WHEN status = 'pass' THEN 'Passed' WHEN status = 'fail' THEN 'Failed' ELSE status END AS status,
       CAST(count(check_name) AS BIGINT) AS checks
FROM quality_results
WHERE layer IS NOT NULL AND status IS NOT NULL
GROUP BY ALL
