"""Delivered breweries over time, estimated from stored summaries, against exact counts."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brewlake.functions.json import field_text, with_json_object
from brewlake.operators import delivery
from brewlake.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reach_is_close_to_exact_counts(spark, data_root, scratch, scale):
    bronze = read_table(spark, f"{data_root}/{scale}", "bronze_records")
    rows = with_json_object(bronze, "raw_payload", "_obj").select(
        "landing_date", F.coalesce(field_text("_obj", "country"), F.lit("unknown")).alias("country"), field_text("_obj", "id").alias("id")).distinct().collect()
    seen = defaultdict(set)
    for r in rows:
        if r.id:
            seen[r.landing_date, r.country].add(r.id)
    dates = {d: dt.date.fromisoformat(d) for d, _ in seen}
    want = {}
    for day, end in dates.items():
        for (landed, country), ids in seen.items():
            if 0 <= (end - dates[landed]).days < 28:
                want[day, country] = want.get((day, country), set()) | ids
    # Stored in two parts, one date of them twice: nothing counts double.
    half = sorted(dates)[len(dates) // 2]
    delivery.summarise_deliveries(bronze.where(F.col("landing_date") <= half), scratch)
    delivery.summarise_deliveries(bronze.where(F.col("landing_date") >= half), scratch)
    got = {(r.landing_date, r.country): r.breweries for r in delivery.reach(spark, scratch).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - len(ids)) <= 0.05 * len(ids) + 1 for k, ids in want.items())
    whole = {r.country: r.breweries for r in delivery.distinct_in_period(spark, scratch, min(dates), max(dates), by=("country",)).collect()}
    exact = defaultdict(set)
    for (_, country), ids in seen.items():
        exact[country] |= ids
    assert set(whole) == set(exact) and all(abs(whole[c] - len(ids)) <= 0.05 * len(ids) + 1 for c, ids in exact.items())
