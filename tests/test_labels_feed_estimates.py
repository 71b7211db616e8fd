"""Stage labels and sentences over events built here (made up for the tests),
and the alert feed, layer verdicts and approximate baselines against
brute-force versions over the stored tables."""

from collections import Counter

import pandas as pd
import pytest

from brewlake.operators.ops import current_events, execution_sentence, source_label
from brewlake.plans import jobs
from brewlake.sources.tables import EXECUTION_EVENTS
from tests.helpers import duck_tables, rows_of_spark


def _event(stage, run, ts, status="success", source_type=None, fallback_used=None):
    row = {f.name: None for f in EXECUTION_EVENTS.fields}
    row.update(layer="ops", stage=stage, status=status, run_id=run, event_timestamp_utc=ts,
               source_type=source_type, fallback_used=fallback_used)
    return tuple(row[f.name] for f in EXECUTION_EVENTS.fields)


EVENTS = [
    _event("daily_api", "r1", "2024-03-01T00:00:00Z", source_type="sample"),
    _event("daily_api", "r2", "2024-03-02T00:00:00Z", source_type="API"),  # newest: the API
    _event("local_pyspark_pipeline", "r3", "2024-03-02T05:06:07.123456+00:00", "SUCCESS", "sample", True),
    _event("nightly", "r4", "2024-03-03 01:02:03", "failed", "sample", None),
    _event("nightly", "r5", "not a time", "success", "api"),  # unparseable time loses to a parsed one
    _event("manual", "r6", "2024-03-04T00:00:00Z", None, None),
    _event("late", "r7", "garbled", "success", "sample", False),
]


def test_source_label_takes_each_stage_newest_event(spark):
    events = spark.createDataFrame(EVENTS, EXECUTION_EVENTS)
    got = dict(source_label(events, "Brewery API", "Output Root").collect())
    assert got == {
        "daily_api": "Brewery API",
        "local_pyspark_pipeline": "Local Sample Dataset (API fallback)",
        "nightly": "Local Sample Dataset",
        "manual": "Output Root",
        "late": "Local Sample Dataset",
    }


def test_execution_sentence_per_stage(spark):
    events = spark.createDataFrame(EVENTS, EXECUTION_EVENTS)
    got = dict(execution_sentence(events).collect())
    assert got == {
        "daily_api": "Daily Api completed successfully on 2024-03-02 00:00 UTC.",
        "local_pyspark_pipeline": "Local PySpark Pipeline completed successfully on 2024-03-02 05:06 UTC.",
        "nightly": "Nightly finished with status Failed.",
        "manual": "No execution summary is available right now.",
        "late": "Late finished with status Success.",
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_by_layer_matches_brute_force(spark, data_root, scale):
    q = pd.read_parquet(f"{data_root}/{scale}/quality_results.parquet")
    q = q[q.layer.notna()].copy()
    q["label"] = q.layer.map(lambda s: " ".join(w[:1].upper() + w[1:].lower() for w in s.split(" ")))
    want = Counter()
    for (run, label), g in q.groupby(["run_id", "label"], dropna=False):
        failed = int((g.status.str.lower() == "fail").sum())
        run = None if pd.isna(run) else run
        want[(run, label, "Attention" if failed else "Passed", failed, len(g))] += 1
    got = jobs.quality_by_layer(spark, f"{data_root}/{scale}")
    assert rows_of_spark(got, ["run_id", "layer", "status", "failed_checks", "total_checks"]) == want


RULES = [
    "alert_run_failure", "alert_critical_quality", "alert_volume_drop", "alert_layer_drop",
    "alert_freshness", "alert_missing_run", "alert_quality_drift",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alert_feed_is_the_union_of_its_rules(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    feed = jobs.alert_feed(spark, root)
    cols = feed.columns
    union = Counter()
    for rule in RULES:
        union.update(rows_of_spark(getattr(jobs, rule)(spark, root), cols))
    assert rows_of_spark(feed, cols) == union


EXACT_DISTINCT_SQL = """
WITH parsed AS (
  SELECT CASE WHEN CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' END
              THEN raw_payload::JSON END AS j
  FROM bronze_records
)
SELECT coalesce(json_extract_string(j, '$.country'), 'unknown') AS country,
       coalesce(json_extract_string(j, '$.state_province'), 'unknown') AS state_province,
       count(DISTINCT json_extract_string(j, '$.id')) AS exact
FROM parsed
WHERE json_extract_string(j, '$.id') <> ''
GROUP BY 1, 2
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_its_error_bound(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    exact = {
        (c, s): n for c, s, n in duck_tables(root, ["bronze_records"]).execute(EXACT_DISTINCT_SQL).fetchall()
    }
    got = {(r["country"], r["state_province"]): r["breweries"]
           for r in jobs.approx_distinct_breweries_by_location(spark, root).collect()}
    assert set(got) == set(exact)
    for group, n in exact.items():
        assert abs(got[group] - n) <= 0.05 * n + 1, (group, got[group], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_within_their_rank_bound(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    cur = current_events(spark.read.parquet(f"{root}/execution_events.parquet"))
    volumes = cur.where("records_in IS NOT NULL").select("stage", "records_in").toPandas()
    got = {r["stage"]: r for r in jobs.approx_volume_quantiles_by_stage(spark, root).collect()}
    assert len(got) == volumes.stage.nunique(dropna=False)
    for stage, g in volumes.groupby("stage", dropna=False):
        values = sorted(g.records_in)
        n = len(values)
        row = got[None if pd.isna(stage) else stage]
        assert row["runs"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (stage, name, row[name])
