"""Plain SQL (DuckDB dialect) stating what some queries return.

Each query's SQL lives beside its operator module as ``<query>.sql``; the
tests run it over the same tables and compare results with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def query_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the package."""
    out = {}
    for path in sorted(_HERE.rglob("*.sql")):
        out[path.stem] = path.read_text()
    return out
