"""Streams over run events: the current event per run, and run alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.operators.alerts import alert_rows, volume_drops
from brewlake.operators.ops import EVENT_COLUMNS, newest_struct, with_event_time
from brewlake.plans.keyed import read_keyed, replace_keys
from brewlake.sources.tables import EXECUTION_EVENTS


def _fold_rows(events: DataFrame) -> DataFrame:
    """Per run and source file: the newest row (as a struct) and the number of
    rows.  A file arrives whole, so one that is read again changes nothing."""
    return with_event_time(events).groupBy("run_id", "file").agg(
        F.max(newest_struct()).alias("e"), F.count(F.lit(1)).alias("n")
    )


def _expand(state: DataFrame) -> DataFrame:
    state = state.groupBy("run_id").agg(F.max("e").alias("e"), F.sum("n").alias("n"))
    return state.select(*[F.col(f"e.{c}").alias(c) for c in EVENT_COLUMNS], "e.event_time", F.col("n").alias("events_for_run"))


def run_alerts(current: DataFrame, min_ratio: float = 0.70) -> DataFrame:
    """Failure and volume-drop alerts of current events."""
    failed = current.where(F.lower("status") == "failed")
    fail_alerts = alert_rows(failed, "pipeline_failure", "high", "run_id", "stage", F.lit(None), F.lit(None), "event_time")
    return fail_alerts.unionByName(volume_drops(current, min_ratio, ()))


class OpsHistoryState:
    """Current event per run folded from a stream of events.  A batch reads and writes
    only the runs it has events of; folding a batch again changes nothing."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        nothing = _fold_rows(spark.createDataFrame([], EXECUTION_EVENTS).withColumn("file", F.lit("")))
        self._runs, self._alerts = nothing.schema, run_alerts(_expand(nothing)).schema

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        rows = read_keyed(self.spark, f"{self.root}/{table}", "run_id", schema)
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def fold(self, batch: DataFrame) -> None:
        """Add a batch of events, each with the ``file`` it came from."""
        touched = batch.select("run_id").distinct()
        before = self._read("runs", self._runs).join(touched, "run_id", "left_semi")
        rows = _fold_rows(batch).unionByName(before).groupBy("run_id", "file").agg(F.max("e").alias("e"), F.max("n").alias("n"))
        stored = replace_keys(rows, f"{self.root}/runs", "run_id", self._runs)
        replace_keys(run_alerts(_expand(stored)), f"{self.root}/alerts", "run_id", self._alerts, keys=touched)

    def current(self) -> DataFrame:
        return _expand(self._read("runs", self._runs))

    def alerts(self) -> DataFrame:
        return self._read("alerts", self._alerts)


def stream_ops_history(
    spark: SparkSession, source: str, state_root: str, checkpoint: str, max_files_per_trigger: int | None = None, source_options: dict | None = None
) -> OpsHistoryState:
    """Fold event files arriving under ``source`` into the current event per run
    (and its alerts) until no new files are left."""
    state = OpsHistoryState(spark, state_root)
    reader = spark.readStream.schema(EXECUTION_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader = reader.options(**(source_options or {}))
    query = (
        reader.parquet(source).select("*", F.col("_metadata.file_path").alias("file"))
        .writeStream.foreachBatch(lambda batch, _: state.fold(batch))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return state
