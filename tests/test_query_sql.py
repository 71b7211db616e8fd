"""Each query with a SQL statement beside its code returns the same multiset of
rows as that SQL run by DuckDB over the same stored tables."""

import pytest

from brewlake.plans import jobs, write_jobs
from brewlake.sql import query_sql
from tests.helpers import duck_tables, rows_of_duck, rows_of_spark

TABLES = ["bronze_records", "source_pages", "execution_events", "quality_results", "gold_snapshots", "pipeline_schedules"]


def _job(name):
    """The job of a query: read-only jobs first, then jobs that write (into a
    fresh folder under the session's checkpoint folder) and streams."""
    return getattr(jobs, name, None) or getattr(write_jobs, name)


@pytest.mark.parametrize("name", sorted(query_sql()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_its_sql(spark, data_root, name, scale):
    root = f"{data_root}/{scale}"
    got = _job(name)(spark, root)
    con = duck_tables(root, TABLES)
    cols = got.columns
    names, b = rows_of_duck(con, query_sql()[name], cols)
    assert names == cols
    a = rows_of_spark(got, cols)
    assert sum(a.values()) == sum(b.values())
    assert a == b
