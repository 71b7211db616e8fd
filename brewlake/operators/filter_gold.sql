-- Gold with no filter, ranked per run: count desc, then state, type, country asc, nulls last.
SELECT *, CAST(rank() OVER (PARTITION BY run_id ORDER BY brewery_count DESC NULLS LAST,
                            state_province ASC NULLS LAST, brewery_type ASC NULLS LAST,
                            country ASC NULLS LAST) AS BIGINT) AS position
FROM gold_snapshots
