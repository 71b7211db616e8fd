"""Write paths: the medallion run, gate modes, replays and merges, each in a
fresh folder.  Page bodies are made up for the tests."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from brewlake.operators.gold import gold_counts
from brewlake.operators.silver import silver_table
from brewlake.plans import merge, pipeline
from brewlake.sources.tables import SOURCE_PAGES

T = datetime(2024, 6, 1, tzinfo=timezone.utc)
T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)

GOOD = '[{"id": "1", "name": "A", "brewery_type": "micro", "city": "X", "country": "US", "state_province": "01"},' \
       ' {"id": "2", "name": "B", "brewery_type": "brewpub", "city": "X", "country": "US", "state_province": "a/b x"},' \
       ' {"id": "3", "name": "C", "brewery_type": "micro", "city": "Y", "country": "US", "state_province": ""}]'
BAD = '[{"id": "1", "name": "", "brewery_type": "micro", "city": "X", "country": "US"},' \
      ' {"id": "1", "name": "A", "brewery_type": "micro", "city": "X", "country": "US"}]'


def file_pages(spark, body):
    return spark.createDataFrame(
        [(1, None, "file", "sample.json", None, None, None, 1, None, None, body, T0),
         (2, None, "file", "broken.json", None, None, None, 1, None, None, "[{", T0)],
        SOURCE_PAGES,
    )


def _row_key(r):
    return str(tuple(r))


def settings(mode="report"):
    return pipeline.RunSettings(clock=T, stage="test_stage", gate_mode=mode)


def test_merge_order_does_not_matter(spark, sf001, scratch):
    from brewlake.sources.tables import read_table

    bronze = read_table(spark, sf001, "bronze_records").where(F.col("landing_date") <= "2024-03-10")
    dates = sorted(r[0] for r in bronze.select("landing_date").distinct().collect())
    at_once = merge.current_silver(bronze)
    stepwise = merge.upsert_landing_dates(spark, bronze, scratch + "/a", list(reversed(dates)), dates_per_merge=3)
    again = merge.upsert_landing_dates(spark, bronze, scratch + "/a", dates)
    want = sorted(at_once.collect(), key=_row_key)
    assert sorted(stepwise.collect(), key=_row_key) == want
    assert sorted(again.collect(), key=_row_key) == want


def test_merge_when_a_late_row_moves_a_run_start(spark, scratch):
    from brewlake.sources.tables import BRONZE

    def row(run, t, name, seq):
        # Payloads made up for the test.
        return ("1", "2024-03-01", run, t, '{"id": "1", "name": "%s"}' % name, "s", seq)

    first = [row("A", "2024-03-01T05:00:00Z", "a-late", 1), row("B", "2024-03-01T03:00:00Z", "b", 0)]
    second = [row("A", "2024-03-01T01:00:00Z", "a-early", 0)]
    store = merge.CurrentSilverStore(spark, scratch + "/store")
    store.merge(spark.createDataFrame(first, BRONZE), ["b1"])
    assert store.current().first().name == "a-late"
    # Run A now starts at 01:00, before B (03:00): B's version wins.
    store.merge(spark.createDataFrame(second, BRONZE), ["b2"])
    at_once = merge.current_silver(spark.createDataFrame(first + second, BRONZE))
    assert [tuple(r) for r in store.current().collect()] == [tuple(r) for r in at_once.collect()]
    assert store.current().first().name == "b"
    # Merging a batch again changes nothing.
    assert store.merge(spark.createDataFrame(second, BRONZE), ["b2"]) is None


def test_small_merge_touches_few_buckets_and_counts_by_changes(spark, sf001, scratch):
    from brewlake.sources.tables import BRONZE, read_table
    from brewlake.streaming.bronze_stream import current_counts, stored_counts

    bronze = read_table(spark, sf001, "bronze_records").where(F.col("landing_date") <= "2024-03-10")
    store = merge.CurrentSilverStore(spark, scratch + "/store", buckets=16)
    store.merge(bronze, ["all"], with_counts=True)
    before = store._places(1)
    # Payloads made up for the test: a new brewery, and a known one that changes its type.
    known = store.current().where("brewery_type = 'micro'").first().brewery_id
    later = spark.createDataFrame(
        [(k, "2024-03-11", "zz", "2024-03-11T00:00:00Z", f'{{"id": "{k}", "brewery_type": "brewpub", "country": "US"}}', "s", n)
         for n, k in enumerate(["made-up", known])], BRONZE)
    store.merge(later, ["later"], with_counts=True)
    changed = {b for b, v in store._places(2).items() if v == 2}
    assert 1 <= len(changed) <= 2 and {b: v for b, v in store._places(2).items() if b not in changed}.items() <= before.items()
    want = merge.current_silver(bronze.unionByName(later))
    assert sorted(store.current().collect(), key=_row_key) == sorted(want.collect(), key=_row_key)
    assert sorted(stored_counts(store).collect(), key=_row_key) == sorted(current_counts(want).collect(), key=_row_key)
