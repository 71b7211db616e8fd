"""Silver, gold and checks on small bronze batches built here.

Payloads below are made up for the tests."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from brewlake.operators.gold import gold_counts
from brewlake.operators.quality import (
    duplicate_keys,
    quality_gate_verdict,
    required_field_gaps,
    run_quality_checks,
)
from brewlake.operators.silver import silver_table
from brewlake.sources.tables import BRONZE

T = datetime(2024, 6, 1, tzinfo=timezone.utc)


def bronze(spark, rows):
    full = [(r[0], "2024-03-01", r[1], "2024-03-01T00:00:00+00:00", r[2], r[3], r[4]) for r in rows]
    return spark.createDataFrame(full, BRONZE)


ROWS = [
    # record_id, run_id, payload, source_ref, ingest_seq
    ("1", "r1", '{"id": "1", "name": "A", "brewery_type": "micro", "city": "X", "country": "US", "state_province": "TX"}', "s", 0),
    ("1", "r1", '{"id": "1", "name": "A2", "brewery_type": "micro", "city": "X", "country": "US", "state_province": "CO"}', "s", 5),
    ("2", "r1", '{"id": "2", "name": "", "brewery_type": null, "city": " ", "state_province": null}', "s", 1),
    ("", "r1", '{"name": "no id", "brewery_type": "micro", "city": "Y", "country": "US"}', "s", 2),
    ("", "r1", '{"id": null, "name": "null id", "brewery_type": "micro", "city": "Y", "country": "US"}', "s", 3),
    ("3", "r1", '{"id": "3", "name": "broken', "s", 4),
    ("1", "r2", '{"id": "1", "name": "A", "brewery_type": "micro", "city": "X", "country": "US", "state_province": "TX"}', "s", 0),
]


def test_silver_survivor_defaults_and_null_groups(spark):
    s = silver_table(bronze(spark, ROWS))
    got = {(r.run_id, r.brewery_id): r for r in s.collect()}
    # Latest arrival wins: ingest_seq 5 beats 0.
    assert got[("r1", "1")].state_province == "CO" and got[("r1", "1")].name == "A2"
    # Null location parts default to 'unknown', '' and ' ' stay.
    assert got[("r1", "2")].country == "unknown" and got[("r1", "2")].state_province == "unknown"
    assert got[("r1", "2")].city == " " and got[("r1", "2")].name == ""
    # Absent, JSON-null and unparseable ids share the null group: one row.
    assert ("r1", None) in got and len([k for k in got if k[0] == "r1"]) == 3
    assert len(got) == 4


def test_silver_does_not_depend_on_partitioning(spark):
    b = bronze(spark, ROWS)
    a = sorted(map(tuple, silver_table(b.repartition(1)).collect()), key=str)
    c = sorted(map(tuple, silver_table(b.repartition(7, "ingest_seq").orderBy(F.rand(3))).collect()), key=str)
    assert a == c


def test_gold_counts_distinct_non_null_ids(spark):
    g = gold_counts(silver_table(bronze(spark, ROWS)), T)
    per_run = {r.run_id: 0 for r in g.collect()}
    for r in g.collect():
        per_run[r.run_id] += r.brewery_count
        assert r.brewery_count >= 0
    assert per_run == {"r1": 2, "r2": 1}


def test_required_gaps_and_duplicates(spark):
    b = bronze(spark, ROWS)
    gaps = {(r.run_id, r.field): r.gaps for r in required_field_gaps(b).collect()}
    # id: absent, null, unparseable -> 3; name: '' and unparseable -> 2.
    assert gaps[("r1", "brewery_id")] == 3
    assert gaps[("r1", "name")] == 2
    assert gaps[("r1", "city")] == 1
    assert gaps[("r2", "name")] == 0
    dups = {r.run_id: r for r in duplicate_keys(b).collect()}
    assert dups["r1"].repeated_keys == 1 and dups["r1"].extra_rows == 1 and dups["r1"].has_duplicates
    assert not dups["r2"].has_duplicates


def test_three_check_rows_and_gate(spark):
    b = bronze(spark, ROWS)
    checks = run_quality_checks(b, gold_counts(silver_table(b), T), T)
    rows = {(r.run_id, r.check_name): r for r in checks.collect()}
    assert len(rows) == 6
    req = rows[("r1", "required_fields")]
    assert req.status == "fail" and req.message.startswith('{"brewery_id": 3, "brewery_type": ')
    assert rows[("r2", "duplicate_primary_keys")].message == "No duplicates found in bronze."
    verdict = {r.run_id: r for r in quality_gate_verdict(checks).collect()}
    assert verdict["r1"].message == "Critical quality checks failed: duplicate_primary_keys, required_fields"
    assert verdict["r2"].gate_status == "pass" and verdict["r2"].message is None


def test_gate_ignores_other_case_and_counts_repeats(spark):
    q = spark.createDataFrame(
        [("silver", "required_fields", "FAIL", "m", 1, "r", "", "t"),
         ("bronze", "duplicate_primary_keys", "fail", "m", 1, "r", "", "t"),
         ("bronze", "duplicate_primary_keys", "fail", "m", 1, "r", "", "t")],
        "layer string, check_name string, status string, metric_name string, metric_value bigint, run_id string, message string, checked_at_utc string",
    )
    r = quality_gate_verdict(q).first()
    assert r.failed_checks == 2
    assert r.message == "Critical quality checks failed: duplicate_primary_keys, duplicate_primary_keys"


def test_negative_gold_count_needs_attention_but_passes_the_gate(spark):
    from brewlake.operators.quality import negative_counts_per_run
    from brewlake.operators.serving import health_state
    from brewlake.sources.tables import EXECUTION_EVENTS, GOLD_SNAPSHOTS

    b = bronze(spark, ROWS[-1:])
    gold = gold_counts(silver_table(b), T)
    # Gold altered after the fact: one count made negative.
    altered = gold.withColumn("brewery_count", F.lit(-1).cast("bigint"))
    assert negative_counts_per_run(spark.createDataFrame(altered.collect(), GOLD_SNAPSHOTS)).first().status == "fail"
    checks = run_quality_checks(b, altered, T)
    assert {r.check_name: r.status for r in checks.collect()} == {
        "required_fields": "pass", "duplicate_primary_keys": "pass", "negative_brewery_count": "fail"}
    assert quality_gate_verdict(checks).first().gate_status == "pass"
    events = spark.createDataFrame([], EXECUTION_EVENTS)
    assert health_state(checks.select(*[c for c in checks.columns]).withColumn(
        "checked_at_utc", F.col("checked_at_utc").cast("string")), events).first().health == "Attention"
