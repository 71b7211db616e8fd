-- Top-level payload fields per landing date: presence, JSON nulls, non-text values.
WITH p AS (
  SELECT landing_date, CASE WHEN CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' END THEN raw_payload::JSON END AS j FROM bronze_records
), k AS (
  SELECT landing_date, j, unnest(json_keys(j)) AS field FROM p WHERE j IS NOT NULL
), typed AS (
  SELECT landing_date, field, json_type(j, '$."' || field || '"') AS kind FROM k
)
SELECT landing_date, field,
       CAST(count(*) AS BIGINT) AS present_rows,
       CAST(count(*) FILTER (WHERE kind = 'NULL') AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE kind NOT IN ('NULL', 'VARCHAR')) AS BIGINT) AS non_text_rows,
       field IN ('id', 'name', 'brewery_type', 'street', 'city', 'state_province', 'postal_code', 'country',
                 'longitude', 'latitude', 'phone', 'website_url') AS known
FROM typed GROUP BY landing_date, field
