-- Per run: non-empty keys on two or more rows and the extra rows they bring.
WITH k AS (
  SELECT run_id, record_id, count(*) AS n FROM bronze_records GROUP BY run_id, record_id
)
SELECT run_id,
       CAST(count(*) FILTER (WHERE record_id <> '' AND n >= 2) AS BIGINT) AS repeated_keys,
       CAST(coalesce(sum(n) FILTER (WHERE record_id <> '' AND n >= 2), 0)
            - count(*) FILTER (WHERE record_id <> '' AND n >= 2) AS BIGINT) AS extra_rows,
       count(*) FILTER (WHERE record_id <> '' AND n >= 2) > 0 AS has_duplicates
FROM k
GROUP BY run_id
