"""Run-history queries and alert rules on events built here (made up for the tests)."""

from datetime import datetime, timezone

from brewlake.operators.alerts import alert_missing_run, alert_run_failure, alert_volume_drop, outage_windows
from brewlake.operators.ops import current_events, execution_history, latest_execution
from brewlake.sources.tables import EXECUTION_EVENTS, PIPELINE_SCHEDULES


def events(spark, rows):
    full = [
        ("ops", r[0], r[1], r[2], r[3], r[4], "d", r[5], None, None, None, None, None, None, None, None, None)
        for r in rows
    ]
    return spark.createDataFrame(full, EXECUTION_EVENTS)


EV = [
    # stage, status, run_id, records_in, records_out, time text
    ("s1", "failed", "a", 10, 7, "2024-03-01T00:00:00+00:00"),
    ("s1", "success", "a", 10, 7, "2024-03-01T01:00:00Z"),
    ("s1", "FAILED", "b", 10, 6, "2024-03-02 00:00:00"),
    ("s1", "success", "c", 10, 9, "not a time"),
    ("s1", "failed", "c", 10, 9, None),
]


def test_current_event_prefers_parsed_later_time(spark):
    cur = {r.run_id: r for r in current_events(events(spark, EV)).collect()}
    assert cur["a"].status == "success" and cur["a"].events_for_run == 2
    # Both times of run c are unparseable: the greater row by stored columns wins.
    assert cur["c"].status == "success" and cur["c"].event_time is None


def test_failure_alert_settles_reruns_and_volume_ratio_is_exact(spark):
    e = events(spark, EV)
    assert sorted(r.run_id for r in alert_run_failure(e).collect()) == ["b"]
    # 7 of 10 is not below 0.70; 6 of 10 is.
    assert sorted(r.run_id for r in alert_volume_drop(e).collect()) == ["b"]


def test_history_positions_and_latest(spark):
    e = events(spark, EV)
    pos = sorted((r.position, r.run_id, r.status) for r in execution_history(e).collect())
    assert pos[0] == (1, "b", "FAILED") and pos[1] == (2, "a", "Success")
    assert [p[0] for p in pos] == [1, 2, 3, 4, 4]
    latest = latest_execution(e).first()
    assert latest.status == "Failed" and latest.timestamp == "2024-03-02 00:00 UTC" and latest.fallback_used == "no"
    empty = latest_execution(spark.createDataFrame([], EXECUTION_EVENTS)).first()
    assert empty.details == "No execution event was found." and empty.stage == "n/a" and empty.fallback_reason == ""


def test_missing_slots_and_outages(spark):
    sched = spark.createDataFrame(
        [("s1", "api", 1440, 1440, datetime(2024, 3, 1, tzinfo=timezone.utc), None, "u", "f")], PIPELINE_SCHEDULES
    )
    e = events(spark, EV)
    start, end = datetime(2024, 3, 1, tzinfo=timezone.utc), datetime(2024, 3, 6, tzinfo=timezone.utc)
    alerts = {(r.event_time.day, r.alert) for r in alert_missing_run(e, sched, start, end).collect()}
    # Day 1 has a success, day 2 only a failure, days 3-5 nothing.
    assert alerts == {(2, "no_successful_run"), (3, "missing_run"), (4, "missing_run"), (5, "missing_run")}
    windows = [(r.window_start.day, r.window_end.day, r.missing_slots) for r in outage_windows(e, sched, start, end).collect()]
    assert windows == [(3, 6, 3)]


def test_ratio_threshold_is_exact(spark):
    from pyspark.sql import functions as F

    from brewlake.operators.alerts import ratio_below

    df = spark.createDataFrame([(7, 10), (41, 59), (69, 100), (70, 100), (0, 5), (10**15, 10**15 + 1)], "p long, w long")
    got = [r[0] for r in df.select(ratio_below(F.col("p"), F.col("w"), 0.70)).collect()]
    assert got == [False, True, True, False, True, False]
