"""Rows that arrive late, twice or through a new stream; all rows are made up for the tests."""

from pyspark.sql import functions as F

from brewlake.functions.json import field_text, with_json_object
from brewlake.operators.ranking import rank_rows
from brewlake.operators.silver import to_double
from brewlake.plans.merge import upsert_landing_dates
from brewlake.sources.csv_io import scan_csv_ops, write_csv
from brewlake.sources.tables import BRONZE, EXECUTION_EVENTS
from brewlake.streaming.bronze_stream import stream_bronze_to_silver
from brewlake.streaming.ops_stream import stream_ops_history


def _landed(spark, run, key):
    payload = f'{{"id": "{key}", "name": "made-up {key}"}}'
    return spark.createDataFrame([(key, "2024-03-01", run, f"2024-03-01T0{run}:00:00+00:00", payload, "file", 0)], BRONZE)


def test_new_run_on_a_merged_date_appears(spark, scratch):
    one, both = _landed(spark, "1", "a"), _landed(spark, "1", "a").unionAll(_landed(spark, "2", "b"))
    assert upsert_landing_dates(spark, one, scratch + "/s").count() == 1
    assert upsert_landing_dates(spark, both, scratch + "/s").count() == 2
    assert upsert_landing_dates(spark, both, scratch + "/s").count() == 2


def test_second_stream_adds_its_rows(spark, scratch):
    for k, (run, key) in enumerate([("1", "a"), ("2", "b")]):
        _landed(spark, run, key).write.parquet(f"{scratch}/src{k}")
        store = stream_bronze_to_silver(spark, f"{scratch}/src{k}", scratch + "/state", f"{scratch}/ckpt{k}")
    assert store.current().count() == 2


def test_events_read_again_count_once(spark, scratch):
    event = {f.name: None for f in EXECUTION_EVENTS.fields} | {"run_id": "r", "status": "success", "event_timestamp_utc": "2024-03-01T00:00:00Z"}
    spark.createDataFrame([tuple(event.values())] * 2, EXECUTION_EVENTS).coalesce(1).write.parquet(scratch + "/src")
    for k in range(2):
        state = stream_ops_history(spark, scratch + "/src", scratch + "/state", f"{scratch}/ckpt{k}")
    assert [r.events_for_run for r in state.current().collect()] == [2]


def test_json_values_with_repeated_keys_and_trailing_text(spark):
    rows = spark.createDataFrame([('{"id":"x","id":"y"}',), ('{"id":"x"}] junk',), ('{"id":"x"},1',), (' {"id":"x"} ',)], "t string")
    got = with_json_object(rows, "t", "o").select(field_text("o", "id").alias("id")).collect()
    assert [r.id for r in got] == ["y", None, None, "x"]


def test_csv_keeps_blanks_and_numbers_end_at_the_text_end(spark, scratch):
    write_csv(spark.createDataFrame([(" pass", "x ")], "status string, message string"), scratch + "/c")
    assert [(r.status, r.message) for r in scan_csv_ops(spark, scratch + "/c").collect()] == [(" pass", "x ")]
    assert spark.createDataFrame([("12.5\n",)], "t string").select(to_double(F.col("t"))).first()[0] is None


def test_ranks_do_not_rely_on_reused_shuffles(spark):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = rank_rows(spark.range(300_000).select(F.col("id")), [F.col("id")], [False])
        assert ranked.where(F.col("position") != F.col("id") + 1).count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
