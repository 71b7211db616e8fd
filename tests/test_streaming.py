"""Streams equal their batch queries, whatever the batching, and resume."""

from pyspark.sql import functions as F

from brewlake.operators.ops import current_events
from brewlake.plans.merge import current_silver
from brewlake.sources.tables import read_table
from brewlake.streaming.bronze_stream import current_counts, stored_counts, stream_bronze_to_silver
from brewlake.streaming.ops_stream import stream_ops_history
from brewlake.streaming.pages_stream import stream_page_ingest


def _split(df, path, parts):
    """Write ``df`` as ``parts`` files in shuffled order, to arrive as a stream."""
    df.withColumn("_p", (F.rand(7) * parts).cast("int")).repartition(parts, "_p").drop("_p").write.parquet(path)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_bronze_stream_equals_batch_merge_and_resumes(spark, sf001, scratch):
    bronze = read_table(spark, sf001, "bronze_records").where(F.col("landing_date") <= "2024-03-15")
    src = scratch + "/src"
    _split(bronze, src, 6)
    store = stream_bronze_to_silver(spark, src, scratch + "/state", scratch + "/ckpt", with_counts=True, max_files_per_trigger=2)
    want = current_silver(bronze)
    assert _rows(store.current()) == _rows(want)
    assert _rows(stored_counts(store)) == _rows(current_counts(want))
    # Restarting on the same checkpoint with no new files changes nothing.
    again = stream_bronze_to_silver(spark, src, scratch + "/state", scratch + "/ckpt", with_counts=True)
    assert _rows(again.current()) == _rows(want)


def test_ops_stream_equals_compaction(spark, sf001, scratch):
    events = read_table(spark, sf001, "execution_events")
    _split(events, scratch + "/src", 4)
    state = stream_ops_history(spark, scratch + "/src", scratch + "/state", scratch + "/ckpt", max_files_per_trigger=1)
    assert _rows(state.current()) == _rows(current_events(events))
