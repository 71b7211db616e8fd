"""Fetching once, finishing stopped runs, refreshing and promoting gold.  All answers,
events and records are made up for the tests."""

from datetime import datetime, timedelta, timezone

import pytest

from brewlake.plans import upkeep
from brewlake.sources.tables import BRONZE, EXECUTION_EVENTS, GOLD_SNAPSHOTS, QUALITY_RESULTS, SOURCE_PAGES
from brewlake.streaming.pages_stream import PageIngestState

CLOCK = datetime(2024, 6, 1, tzinfo=timezone.utc)


def _table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _answers(request, attempt, headers):
    """Page 1 is readable at the second try; page 2 is empty, or never readable in run 'bad'."""
    assert headers["Accept"] and headers["User-Agent"]
    if request["page"] == 1:
        return (500, "HTTP 500", None) if attempt == 1 else (200, None, '[{"id": "a", "name": "n"}, {"id": "b"}]')
    return 200, None, "[{" if request["run_id"] == "bad" else "[]"


def _no_answer(request, attempt, headers):
    raise AssertionError("asked again")


def test_records_of_a_run_that_fails_after_all_are_withdrawn(spark, scratch):
    page = lambda k, n, attempt, status, body: dict(request_id=k, run_id="r", source_type="api", source_ref="u", page=n, per_page=9, max_pages=5,
                                                    attempt=attempt, http_status=status, body=body, fetched_at=CLOCK)
    state = PageIngestState(spark, scratch)
    state.fold(_table(spark, SOURCE_PAGES, [page(1, 1, 1, 200, '[{"id": "a"}]'), page(2, 2, 1, 200, "[{")]), "one")
    assert state.records().count() == 1
    state.fold(_table(spark, SOURCE_PAGES, [page(3, 2, 2, 200, '[{"id": "b"}]'), page(4, 3, 1, 500, None), page(5, 3, 2, 500, None)]), "two")
    assert state.records().count() == 0


def _bronze(spark, runs):
    return _table(spark, BRONZE, [dict(
        record_id=k, landing_date="2024-05-01", run_id=run, ingested_at_utc="2024-05-01T00:00:00Z", source_ref="f", ingest_seq=n,
        raw_payload=f'{{"id": "{k}", "name": "n", "brewery_type": "micro", "city": "c", "country": "US"}}') for run, keys in runs.items() for n, k in enumerate(keys)])


def test_promotion_serves_the_newest_fit_gold_and_lists_the_rest(spark, scratch):
    runs = {"a1": ("a", "success", "pass"), "a2": ("a", "SUCCESS", "pass"), "a3": ("a", "success", "fail"), "a4": ("a", "failed", "pass"),
            "b1": ("b", "success", None), "c1": ("c", "success", "pass"), "z": (None, None, "pass")}
    at = {r: CLOCK + timedelta(days=n) for n, r in enumerate(runs)}
    tables = lambda names: (
        _table(spark, GOLD_SNAPSHOTS, [dict(brewery_type=t, brewery_count=0, run_id=r, generated_at_utc=at[r]) for r in names for t in (None, None, "t")]),
        _table(spark, QUALITY_RESULTS, [dict(check_name="required_fields", status=runs[r][2], run_id=r) for r in names if runs[r][2]]),
        _table(spark, EXECUTION_EVENTS, [dict(stage=runs[r][0], status=runs[r][1], run_id=r, event_timestamp_utc="2024-05-01T00:00:00Z") for r in names if runs[r][0]]))
    served = lambda rows: {(r.stage, r.run_id): r["count"] for r in rows.groupBy("stage", "run_id").count().collect()}
    assert served(upkeep.promote_gold(spark, *tables(["a1", "c1"]), scratch)) == {("a", "a1"): 3, ("c", "c1"): 3}
    assert served(upkeep.promote_gold(spark, *tables([r for r in runs if r != "c1"]), scratch)) == {("a", "a2"): 3}
    # Stage c has no new gold and keeps what it serves.
    assert served(upkeep.served_gold(spark, scratch)) == {("a", "a2"): 3, ("c", "c1"): 3}
    assert {r.run_id: r.reason for r in upkeep.held_back(spark, scratch).collect()} == {
        "a3": "quality gate failed", "a4": "run did not succeed", "b1": "no checks", "z": "no run event"}
