"""Runs on one root keep to themselves, and replaced keys change at once.  Page
bodies are made up for the tests."""

import os
from datetime import datetime, timezone

from pyspark.sql import types as T
from brewlake.plans.keyed import read_keyed, replace_keys
from brewlake.sources.serving import load_serving_tables
from brewlake.sources.tables import SOURCE_PAGES

CLOCK = datetime(2024, 6, 1, tzinfo=timezone.utc)
SCHEMA = T.StructType().add("key", "string").add("n", "integer")


def _api_pages(spark, run, day, names):
    records = ", ".join(f'{{"id": "{n}", "name": "{n}", "country": "US"}}' for n in names)
    at = datetime(2024, 5, day, 12, tzinfo=timezone.utc)
    return spark.createDataFrame(
        [(k, run, "api", "https://api.example", k, 50, 5, 1, 200, None, body, at) for k, body in enumerate((f"[{records}]", "[]"), 1)], SOURCE_PAGES)


def test_keys_are_replaced_one_by_one(spark, scratch):
    path = scratch + "/table"
    write = lambda rows, **options: replace_keys(spark.createDataFrame(rows, SCHEMA), path, "key", SCHEMA, **options)
    read = lambda: sorted((tuple(r) for r in read_keyed(spark, path, "key", SCHEMA).collect()), key=str)
    assert read_keyed(spark, path, "key", SCHEMA) is None
    write([("a", 1), ("a", 1), ("b", 2), (None, 3)])
    assert read() == [("a", 1), ("a", 1), ("b", 2), (None, 3)]
    write([("b", 4)])
    assert read() == [("a", 1), ("a", 1), ("b", 4), (None, 3)]
    # A write that stopped before its keys were listed is not seen.
    spark.createDataFrame([("a", 9)], SCHEMA).write.parquet(f"{path}/batch=99999999999999999999-lost")
    assert read() == [("a", 1), ("a", 1), ("b", 4), (None, 3)]
    write([], keys=spark.createDataFrame([("a",)], "key string"))
    assert read() == [("b", 4), (None, 3)]
    write([("c", 5)], whole=True)
    assert read() == [("c", 5)]
    write([("b", 6)])
    assert read() == [("b", 6), ("c", 5)]
