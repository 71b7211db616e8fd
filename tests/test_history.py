"""The change log against a brute-force version over rows built here (payloads
made up for the tests, including repeats, a null field and a late run)."""

import json

import pandas as pd

from brewlake.operators.history import change_log
from brewlake.operators.silver import silver_table
from brewlake.sources.tables import BRONZE

FIELDS = ["name", "brewery_type", "city", "state_province", "country", "postal_code", "street", "website_url",
          "phone", "longitude", "latitude"]


def _payload(**kw):
    return json.dumps(dict(kw))


ROWS = [
    ("1", "2024-03-01", "r1", "2024-03-01T00:00:00Z", _payload(id="1", name="A", city="X", latitude="1.5"), "s", 0),
    ("1", "2024-03-01", "r1", "2024-03-01T00:00:00Z", _payload(id="1", name="A", city="X", latitude="1.5"), "s", 1),
    ("1", "2024-03-02", "r2", "2024-03-02T00:00:00Z", _payload(id="1", name="A", city="Y", latitude="1.50"), "s", 0),
    ("1", "2024-03-03", "r3", "2024-03-03T00:00:00Z", _payload(id="1", name=None, city="Y", latitude="2"), "s", 0),
    ("2", "2024-03-02", "r2", "2024-03-02T00:00:00Z", _payload(id="2", name="B"), "s", 1),
    ("2", "2024-03-04", "r4", "bad time", _payload(id="2", name="B2"), "s", 0),
    ("2", "2024-03-01", "r0", "2024-02-28T00:00:00Z", _payload(id="2", name="B0"), "s", 0),
    ("", "2024-03-01", "r1", "2024-03-01T00:00:00Z", _payload(name="no id"), "s", 2),
]


def brute_force(silver: pd.DataFrame, starts: dict) -> set:
    out = set()
    s = silver[silver.brewery_id.notna() & (silver.brewery_id != "")]
    for key, grp in s.groupby("brewery_id"):
        runs = sorted(grp.run_id, key=lambda r: (starts[r] is None, starts[r] or "", r))
        by_run = {r.run_id: r for r in grp.itertuples()}
        for prev, cur in zip(runs, runs[1:]):
            for f in FIELDS:
                a, b = getattr(by_run[prev], f), getattr(by_run[cur], f)
                a = None if pd.isna(a) else a
                b = None if pd.isna(b) else b
                if a != b:
                    out.add((key, cur, prev, f, None if a is None else str(a), None if b is None else str(b)))
    return out


def test_change_log_matches_brute_force(spark):
    bronze = spark.createDataFrame(ROWS, BRONZE)
    got = {tuple(r) for r in change_log(bronze).collect()}
    silver = silver_table(bronze).toPandas()
    starts = {"r0": "2024-02-28", "r1": "2024-03-01", "r2": "2024-03-02", "r3": "2024-03-03", "r4": None}
    assert got == brute_force(silver, starts)
    assert ("2", "r4", "r2", "name", "B", "B2") in got
    assert ("1", "r3", "r2", "name", "A", None) in got


def test_run_key_churn_over_built_runs(spark):
    from brewlake.operators.history import run_key_churn

    rows = [
        # r1 starts first: keys 1, 2 (2 repeated), plus a keyless row.
        ("1", "2024-03-01", "r1", "2024-03-01T00:00:00Z", _payload(id="1"), "s", 0),
        ("2", "2024-03-01", "r1", "2024-03-01T00:00:00Z", _payload(id="2"), "s", 1),
        ("2", "2024-03-01", "r1", "2024-03-01T00:00:00Z", _payload(id="2"), "s", 2),
        ("", "2024-03-01", "r1", "2024-03-01T00:00:00Z", _payload(name="no id"), "s", 3),
        # r2: keeps 2, drops 1, adds 3; a late row does not move its start after r3's.
        ("2", "2024-03-02", "r2", "2024-03-02T00:00:00Z", _payload(id="2"), "s", 0),
        ("3", "2024-03-02", "r2", "2024-03-05T00:00:00Z", _payload(id="3"), "s", 1),
        # r3: only keyless and malformed rows.
        ("", "2024-03-03", "r3", "2024-03-03T00:00:00Z", "{not json", "s", 0),
        # r4 has no parsable start, so it comes last: adds 1 back, drops nothing.
        ("1", "2024-03-04", "r4", "bad time", _payload(id="1"), "s", 0),
        # A row without a run belongs to no run.
        ("9", "2024-03-04", None, "2024-03-04T00:00:00Z", _payload(id="9"), "s", 0),
    ]
    got = {r["run_id"]: tuple(r) for r in run_key_churn(spark.createDataFrame(rows, BRONZE)).collect()}
    assert got == {
        "r1": ("r1", 1, None, 2, None, None, None),
        "r2": ("r2", 2, "r1", 2, 1, 1, 1),
        "r3": ("r3", 3, "r2", 0, 0, 2, 0),
        "r4": ("r4", 4, "r3", 1, 1, 0, 0),
    }
