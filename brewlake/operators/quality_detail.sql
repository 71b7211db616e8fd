-- All checks by stored layer, status and name (nulls last), with status labels.
SELECT CAST(rank() OVER (ORDER BY layer ASC NULLS LAST, status ASC NULLS LAST, check_name ASC NULLS LAST) AS BIGINT) AS position,
       layer, check_name,
       CASE WHEN status = 'pass' THEN 'Passed' WHEN status = 'fail' THEN 'Failed' ELSE status END AS status,
       metric_name, metric_value, run_id, message, CASE WHEN regexp_full_match(checked_at_utc, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?') THEN TRY_CAST(CASE WHEN regexp_matches(checked_at_utc, '(Z|[+-]\d{2}:\d{2})$') THEN checked_at_utc ELSE checked_at_utc || '+00:00' END AS TIMESTAMPTZ) END AS checked_at
FROM quality_results
