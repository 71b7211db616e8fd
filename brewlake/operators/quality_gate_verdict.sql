-- Per run: failing critical check rows (status exactly 'fail') and the gate.
SELECT run_id,
       CASE WHEN count(*) FILTER (WHERE status = 'fail' AND check_name IN ('required_fields', 'duplicate_primary_keys')) > 0
            THEN 'fail' ELSE 'pass' END AS gate_status,
       CAST(count(*) FILTER (WHERE status = 'fail' AND check_name IN ('required_fields', 'duplicate_primary_keys')) AS BIGINT) AS failed_checks,
       CASE WHEN count(*) FILTER (WHERE status = 'fail' AND check_name IN ('required_fields', 'duplicate_primary_keys')) > 0
            THEN 'Critical quality checks failed: ' || string_agg(check_name, ', ' ORDER BY check_name)
                 FILTER (WHERE status = 'fail' AND check_name IN ('required_fields', 'duplicate_primary_keys')) END AS message
FROM quality_results
WHERE run_id IS NOT NULL
GROUP BY run_id
