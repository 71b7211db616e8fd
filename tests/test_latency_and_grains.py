"""Run latency per stage and current location grains, against expected values
worked out by hand over rows built here (payloads and events made up for the
tests, including a rerun, a run without landed rows, unparseable times, a null
stage and a brewery that moved between runs)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from brewlake.operators.gold import location_grains
from brewlake.operators.ops import run_latency_by_stage
from brewlake.operators.serving import gold_run_diff
from brewlake.plans.merge import current_silver
from brewlake.sources.tables import BRONZE, EXECUTION_EVENTS


def _bronze(key, run, ingested, seq=0, **fields):
    payload = json.dumps({"id": key, **fields}) if key is not None else json.dumps(fields)
    return (key or "", "2024-03-01", run, ingested, payload, "src", seq)


def _event(stage, run, ts, status="success"):
    row = {f.name: None for f in EXECUTION_EVENTS.fields}
    row.update(layer="ops", stage=stage, status=status, run_id=run, event_timestamp_utc=ts)
    return tuple(row[f.name] for f in EXECUTION_EVENTS.fields)


def test_run_latency_by_stage(spark):
    bronze = spark.createDataFrame(
        [
            _bronze("1", "r1", "2024-03-01T00:00:00Z"),
            _bronze("2", "r1", "2024-03-01T00:30:00+00:00"),  # later row; the first one counts
            _bronze("1", "r2", "2024-03-02T00:00:00Z"),
            _bronze("1", "r3", "2024-03-03T00:00:00Z"),
            _bronze("1", "r5", "not a time"),
            _bronze("1", "r6", "2024-03-04T00:00:00Z"),
        ],
        BRONZE,
    )
    events = spark.createDataFrame(
        [
            _event("a", "r1", "2024-03-01T00:10:00Z", "failed"),
            _event("a", "r1", "2024-03-01T01:00:00Z"),  # rerun: the current event
            _event("a", "r2", "2024-03-02 01:00:00"),  # ties with r1 at 60 minutes
            _event("a", "r3", "2024-03-03T00:30:00.000000+00:00"),
            _event("a", "r4", "2024-03-04T00:00:00Z"),  # no landed rows
            _event("a", "r5", "2024-03-05T00:00:00Z"),  # unparseable ingest time
            _event(None, "r6", "2024-03-04T00:06:00Z"),
        ],
        EXECUTION_EVENTS,
    )
    got = {r["stage"]: r.asDict() for r in run_latency_by_stage(bronze, events).collect()}
    a = got["a"]
    assert (a["runs"], a["timed_runs"]) == (5, 3)
    assert a["min_latency_minutes"] == pytest.approx(30.0)
    assert a["avg_latency_minutes"] == pytest.approx(50.0)
    assert a["max_latency_minutes"] == pytest.approx(60.0)
    assert a["slowest_run_id"] == "r2"
    assert got[None]["timed_runs"] == 1 and got[None]["max_latency_minutes"] == pytest.approx(6.0)


def test_location_grains_count_current_rows_only(spark):
    bronze = spark.createDataFrame(
        [
            _bronze("1", "r1", "2024-03-01T00:00:00Z", country="A", state_province="x"),
            _bronze("1", "r2", "2024-03-02T00:00:00Z", country="B", state_province="y"),  # moved: counts in B
            _bronze("1", "r2", "2024-03-02T00:00:00Z", 1, country="B", state_province="y"),
            _bronze("2", "r1", "2024-03-01T00:00:00Z", country="B"),  # no state: 'unknown'
            _bronze("3", "r1", "2024-03-01T00:00:00Z", country="B", state_province="y"),
            _bronze(None, "r1", "2024-03-01T00:00:00Z", country="A"),  # no id: not current
        ],
        BRONZE,
    )
    got = {tuple(r) for r in location_grains(current_silver(bronze)).collect()}
    assert got == {
        ("country", "B", None, 3),
        ("country_state", "B", "y", 2),
        ("country_state", "B", "unknown", 1),
    }


def test_changes_of_one_stage_are_spread_over_tasks(spark):
    runs = [f"r{k:02d}" for k in range(40)]
    gold = spark.createDataFrame(
        [("micro", "US", "Ohio", k, r, dt.datetime(2024, 3, 1) + dt.timedelta(days=k)) for k, r in enumerate(runs)]
        + [(None, "US", "Ohio", 5, "r07", dt.datetime(2024, 3, 8))],
        "brewery_type string, country string, state_province string, brewery_count long, run_id string, generated_at_utc timestamp",
    )
    events = spark.createDataFrame([_event("s", r, "2024-03-01T00:00:00Z") for r in runs], EXECUTION_EVENTS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = gold_run_diff(gold, events).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {(r, p, "micro", k, k + 1) for k, (p, r) in enumerate(zip(runs, runs[1:]))} | {("r07", "r06", None, 0, 5), ("r08", "r07", None, 5, 0)}
    assert {(r.run_id, r.previous_run_id, r.brewery_type, r.previous_count, r.current_count) for r in rows} == want
    assert len(rows) == len(want) and len({r.task for r in rows}) > 1
