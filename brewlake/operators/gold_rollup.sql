-- Sums of published counts per run at three grains.
SELECT run_id, 'type' AS grain, brewery_type, NULL::VARCHAR AS country, NULL::VARCHAR AS state_province,
       CAST(sum(brewery_count) AS BIGINT) AS brewery_count
FROM gold_snapshots GROUP BY run_id, brewery_type
UNION ALL
SELECT run_id, 'type_country', brewery_type, country, NULL, CAST(sum(brewery_count) AS BIGINT)
FROM gold_snapshots GROUP BY run_id, brewery_type, country
UNION ALL
SELECT run_id, 'type_country_state', brewery_type, country, state_province, CAST(sum(brewery_count) AS BIGINT)
FROM gold_snapshots GROUP BY run_id, brewery_type, country, state_province
