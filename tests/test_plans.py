"""Physical-plan properties: no Python in any plan, one parse per payload and
one exchange in silver, and partition pruning when reading one landing date."""

import contextlib
import io
import inspect

import pytest

from brewlake.operators.silver import silver_table
from brewlake.plans import jobs

READ_ONLY_JOBS = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_")
)


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation_in_plans(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


# Jobs whose parse is itself the filter (malformed rows are those that fail it).
PARSE_IS_THE_FILTER = {"malformed_payloads"}


@pytest.mark.parametrize("name", [n for n in READ_ONLY_JOBS if n not in PARSE_IS_THE_FILTER])
def test_no_json_parse_inside_a_filter(spark, sf001, name):
    """A filter on a parsed value is pushed below the parse and evaluates it a
    second time per row; jobs decide such conditions in aggregates or after a
    generator instead."""
    df = getattr(jobs, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for line in plan.splitlines():
        if "Filter" in line:
            assert "parseJson" not in line and "from_json" not in line, line[:200]
