-- Bronze rows whose payload is not exactly one JSON object.
SELECT run_id, landing_date, source_ref, ingest_seq, record_id, CAST(length(raw_payload) AS BIGINT) AS payload_length
FROM bronze_records
WHERE NOT coalesce(CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' END, false)
