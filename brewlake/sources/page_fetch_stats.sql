-- Serial paging outcome per API fetch run, replayed from the page log.
WITH api AS (
  SELECT *, CASE WHEN http_status = 200 THEN
              coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END, 0) END AS n
  FROM source_pages WHERE source_type = 'api'
), pages AS (
  SELECT run_id, page, max(max_pages) AS max_pages, bool_or(http_status = 200) AS ok,
         coalesce(arg_max(n, attempt) FILTER (WHERE http_status = 200), 0) AS records
  FROM api GROUP BY run_id, page
), runs AS (
  SELECT run_id, max(max_pages) AS mp,
         min(page) FILTER (WHERE page <= max_pages AND (NOT coalesce(ok, false) OR records = 0)) AS closing
  FROM (SELECT p.*, max(max_pages) OVER (PARTITION BY run_id) AS mp2 FROM pages p) GROUP BY run_id
), joined AS (
  SELECT p.*, r.mp, r.closing FROM pages p JOIN runs r ON p.run_id = r.run_id
)
SELECT run_id,
       CAST(coalesce(any_value(closing), any_value(mp)) AS BIGINT) AS pages_requested,
       CAST(count(*) FILTER (WHERE page < coalesce(closing, mp + 1) AND page <= mp AND records > 0) AS BIGINT) AS pages_with_data,
       CAST(coalesce(sum(records) FILTER (WHERE page < coalesce(closing, mp + 1) AND page <= mp), 0) AS BIGINT) AS records_fetched,
       CASE WHEN bool_or(page = closing AND NOT coalesce(ok, false)) THEN 'failed'
            WHEN coalesce(sum(records) FILTER (WHERE page < coalesce(closing, mp + 1) AND page <= mp), 0) = 0 THEN 'empty'
            ELSE 'complete' END AS outcome,
       any_value(closing) IS NULL AS truncated
FROM joined GROUP BY run_id
