"""Runnable jobs that write layers: each reads the stored tables under
``root``, writes into a fresh folder under the session's shared checkpoint
root (``spark.checkpoint.dir``), and returns what it stored.

Default run context: run id ``RUN_ID`` landed on ``LANDING_DATE`` at ``CLOCK``
by stage ``STAGE``, gate mode ``report``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlake.operators import delivery
from brewlake.plans import backfill, merge, pipeline, replay, storage, upkeep
from brewlake.plans.jobs import CLOCK
from brewlake.plans.storage import Layout
from brewlake.session import job_root
from brewlake.sources import csv_io
from brewlake.sources.serving import load_serving_tables as load_tables
from brewlake.sources.tables import read_table

RUN_ID = "20240601000000-00000"
LANDING_DATE = "2024-06-01"
STAGE = "local_pyspark_pipeline"


def _settings() -> pipeline.RunSettings:
    return pipeline.RunSettings(clock=CLOCK, stage=STAGE, gate_mode="report")


def land_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land the sample-file batch as bronze for one landing date."""
    layout = Layout(job_root(spark, "land_bronze"))
    return pipeline.land_bronze(spark, read_table(spark, root, "source_pages"), layout, LANDING_DATE, RUN_ID, CLOCK)


def run_from_file(spark: SparkSession, root: str) -> DataFrame:
    """The whole flow for the sample-file batch; one summary row."""
    layout = Layout(job_root(spark, "run_from_file"))
    pages = read_table(spark, root, "source_pages")
    return pipeline.run_from_file(spark, pages, layout, RUN_ID, LANDING_DATE, _settings())


def run_from_api(spark: SparkSession, root: str) -> DataFrame:
    """The whole flow for every API fetch run; one summary row per run."""
    layout = Layout(job_root(spark, "run_from_api"))
    return pipeline.run_from_api(spark, read_table(spark, root, "source_pages"), layout, _settings())


def replay_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver rebuilt from stored bronze (every landing date)."""
    layout = Layout(job_root(spark, "replay_silver"))
    return replay.replay_silver(spark, read_table(spark, root, "bronze_records"), layout)


def replay_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold rebuilt from silver written partitioned and read back."""
    layout = Layout(job_root(spark, "replay_gold"))
    replay.replay_silver(spark, read_table(spark, root, "bronze_records"), layout)
    return replay.replay_gold(spark, layout, CLOCK)


def replay_ops(spark: SparkSession, root: str) -> DataFrame:
    """Checks and one event per stored run, reusing stored provenance."""
    layout = Layout(job_root(spark, "replay_ops"))
    return replay.replay_ops(
        spark, read_table(spark, root, "bronze_records"), read_table(spark, root, "execution_events"), layout, STAGE, CLOCK
    )


def backfill_missing_landings(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows for delivered API runs not yet landed."""
    target = Layout(job_root(spark, "backfill")).bronze
    return backfill.backfill_missing_landings(
        spark, read_table(spark, root, "source_pages"), read_table(spark, root, "bronze_records"), target, CLOCK
    )


def silver_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Every landed run merged into one current silver table."""
    store = job_root(spark, "current_silver")
    return merge.upsert_landing_dates(spark, read_table(spark, root, "bronze_records"), store)


def resume_unfinished_runs(spark: SparkSession, root: str) -> DataFrame:
    """Landed runs that lacked gold, checks or a final event, and what was added."""
    tables = [read_table(spark, root, t) for t in ("bronze_records", "gold_snapshots", "quality_results", "execution_events")]
    return upkeep.resume_unfinished_runs(spark, *tables, Layout(job_root(spark, "resume")), STAGE, CLOCK)


def promote_gold(spark: SparkSession, root: str) -> DataFrame:
    """The newest gold of each stage that passed its checks, as served."""
    tables = [read_table(spark, root, t) for t in ("gold_snapshots", "quality_results", "execution_events")]
    return upkeep.promote_gold(spark, *tables, job_root(spark, "promote_gold"))


def refresh_stale_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold rebuilt for runs that received rows after it was generated, in a copy of the stored gold."""
    path = Layout(job_root(spark, "refresh_gold")).gold
    storage.write_gold(read_table(spark, root, "gold_snapshots"), path, whole=True)
    return upkeep.refresh_stale_gold(spark, read_table(spark, root, "bronze_records"), path, CLOCK)


def brewery_reach(spark: SparkSession, root: str) -> DataFrame:
    """Breweries delivered per country in the 28 days up to each landing date, from stored summaries."""
    path = job_root(spark, "delivery_summaries")
    delivery.summarise_deliveries(read_table(spark, root, "bronze_records"), path)
    return delivery.reach(spark, path)


def scan_csv_ops(spark: SparkSession, root: str) -> DataFrame:
    """Check rows exported as one CSV file and read back typed."""
    path = job_root(spark, "csv_ops") + "/quality_results.csv"
    csv_io.write_csv(read_table(spark, root, "quality_results"), path, single_file=True)
    return csv_io.scan_csv_ops(spark, path)


def load_serving_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the serving tables, loaded from an export root holding
    gold and checks as CSV but no events, so the set falls back to ``root``."""
    export = job_root(spark, "serving_export")
    csv_io.write_csv(read_table(spark, root, "gold_snapshots"), f"{export}/gold/breweries_by_type_location.csv")
    csv_io.write_csv(read_table(spark, root, "quality_results"), f"{export}/ops/quality_results.csv")
    stored = {"gold": "gold_snapshots.parquet", "quality": "quality_results.parquet", "events": "execution_events.parquet"}
    tables = load_tables(spark, export, fallback_root=root, fallback_paths=stored)
    return tables.row_counts()


__all__ = [
    "land_bronze", "run_from_file", "run_from_api", "replay_silver", "replay_gold", "replay_ops",
    "backfill_missing_landings", "silver_current_upsert", "scan_csv_ops", "load_serving_tables", "storage",
]


# ---- streams over the stored tables ------------------------------------------
# The stored table is read as a file stream: every Parquet file of the table is
# a unit of arrival, and a stream restarted on the same checkpoint resumes.

def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = job_root(spark, name)
    return f"{base}/state", f"{base}/checkpoint"


def stream_bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Current silver kept up to date from the bronze stream."""
    from brewlake.streaming.bronze_stream import stream_bronze_to_silver as run

    state, ckpt = _stream_paths(spark, "stream_silver")
    store = run(spark, root, state, ckpt, source_options={"pathGlobFilter": "bronze_records.parquet"})
    return store.current()


def stream_gold_counts_current(spark: SparkSession, root: str) -> DataFrame:
    """Gold counts of the current silver fed by the bronze stream."""
    from brewlake.streaming.bronze_stream import stored_counts
    from brewlake.streaming.bronze_stream import stream_bronze_to_silver as run

    state, ckpt = _stream_paths(spark, "stream_gold")
    store = run(spark, root, state, ckpt, with_counts=True, source_options={"pathGlobFilter": "bronze_records.parquet"})
    return stored_counts(store)


def stream_ops_history(spark: SparkSession, root: str) -> DataFrame:
    """Current event per run folded from the event stream."""
    from brewlake.streaming.ops_stream import stream_ops_history as run

    state, ckpt = _stream_paths(spark, "stream_ops")
    return run(spark, root, state, ckpt, source_options={"pathGlobFilter": "execution_events.parquet"}).current()


def stream_run_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Failure and volume-drop alerts settled over the event stream."""
    from brewlake.streaming.ops_stream import stream_ops_history as run

    state, ckpt = _stream_paths(spark, "stream_alerts")
    return run(spark, root, state, ckpt, source_options={"pathGlobFilter": "execution_events.parquet"}).alerts()


def stream_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Delivered records of settled API runs from the page stream."""
    from brewlake.streaming.pages_stream import stream_page_ingest as run

    state, ckpt = _stream_paths(spark, "stream_pages")
    return run(spark, root, state, ckpt, source_options={"pathGlobFilter": "source_pages.parquet"}).records()


def ops_history_compact(spark: SparkSession, root: str) -> DataFrame:
    """The current event per run, stored partitioned by run_id so that
    rewriting a run replaces only that run."""
    from brewlake.operators.ops import current_events

    path = job_root(spark, "ops_compact") + "/execution_events"
    current = current_events(read_table(spark, root, "execution_events")).checkpoint()
    storage.write_ops_by_folder(current, path)
    return current
