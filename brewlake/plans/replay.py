"""Replays: rebuild a layer from the stored layers before it, never from a source.

Replays are idempotent: each one replaces exactly what it owns, so replaying
twice stores the same rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.contract import BREWERIES, DatasetContract
from brewlake.functions.time import timestamp_literal
from brewlake.operators.gold import gold_counts
from brewlake.operators.ops import current_events
from brewlake.operators.quality import per_run_key_stats, quality_rows
from brewlake.operators.silver import silver_table
from brewlake.plans import storage
from brewlake.plans.pipeline import FAIL_DETAILS, OK_DETAILS, EmptyBatchError, critical_failures_per_run
from brewlake.plans.storage import Layout
from brewlake.session import checkpoint_root
from brewlake.sources.tables import PROVENANCE


def bronze_for_dates(bronze: DataFrame, landing_dates=None) -> DataFrame:
    """Stored bronze of the given landing dates (all dates when None).  The
    filter is on the partition column, so only those partitions are read."""
    if landing_dates is None:
        return bronze
    if isinstance(landing_dates, str):
        landing_dates = [landing_dates]
    return bronze.where(F.col("landing_date").isin(*landing_dates))


def replay_silver(
    spark: SparkSession, bronze: DataFrame, layout: Layout, landing_dates=None, contract: DatasetContract = BREWERIES
) -> DataFrame:
    """Rebuild silver from stored bronze of the landing date(s) and replace these
    runs' stored silver, or all of it for all dates; fails before writing when there is no bronze for them."""
    rows = bronze_for_dates(bronze, landing_dates)
    if rows.limit(1).count() == 0:
        raise EmptyBatchError(f"no stored bronze for landing date(s) {landing_dates!r}; silver left untouched")
    return storage.write_silver(silver_table(rows, contract), layout.silver, contract, whole=landing_dates is None)


def replay_gold(spark: SparkSession, layout: Layout, clock: datetime, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Rebuild gold from stored, partitioned silver read with its declared
    schema, and replace the stored gold."""
    silver = storage.read_silver(spark, layout.silver, contract)
    return storage.write_gold(gold_counts(silver, clock, contract), layout.gold, contract, whole=True)


def run_events(
    stats: DataFrame, silver: DataFrame, gold: DataFrame, events: DataFrame, stage: str, clock: datetime,
    ok_details: str = OK_DETAILS, fail_details: str = FAIL_DETAILS, contract: DatasetContract = BREWERIES,
) -> DataFrame:
    """One event per run of ``stats``, from its rebuilt layers.  Stage and provenance are
    those of the run's current stored event; a run without one gets ``stage``."""
    critical = critical_failures_per_run(stats, contract)
    cur = current_events(events).select("run_id", F.col("stage").alias("_stored_stage"), *[f.name for f in PROVENANCE.fields])
    per_run = (
        stats.select("run_id", F.col("bronze_rows").cast("bigint").alias("records_in"))
        .join(silver.groupBy("run_id").agg(F.count(F.lit(1)).alias("records_out")), "run_id", "left")
        .join(gold.groupBy("run_id").agg(F.sum(contract.count_column).alias("gold_total")), "run_id", "left")
        .join(critical, "run_id")
        .join(cur, "run_id", "left")
    )
    failed = F.col("critical_failures") > 0
    return per_run.select(
        F.lit("ops").alias("layer"),
        F.coalesce(F.col("_stored_stage"), F.lit(stage)).alias("stage"),
        F.when(failed, F.lit("failed")).otherwise(F.lit("success")).alias("status"),
        "run_id",
        "records_in",
        F.coalesce(F.col("records_out"), F.lit(0)).cast("bigint").alias("records_out"),
        F.lit(3).cast("bigint").alias("checks_evaluated"),
        F.coalesce(F.col("gold_total"), F.lit(0)).cast("bigint").alias("gold_total"),
        F.when(failed, F.lit(fail_details)).otherwise(F.lit(ok_details)).alias("details"),
        timestamp_literal(clock).alias("event_timestamp_utc"),
        *[F.col(f.name) for f in PROVENANCE.fields],
    )


def replay_ops(
    spark: SparkSession,
    bronze: DataFrame,
    events: DataFrame,
    layout: Layout,
    stage: str,
    clock: datetime,
    ok_details: str = OK_DETAILS,
    fail_details: str = FAIL_DETAILS,
    contract: DatasetContract = BREWERIES,
) -> DataFrame:
    """Recompute the check rows and one event for every stored run, reusing the
    provenance (and stage) of the run's current stored event; no source is read.
    Check rows and events replace only the runs replayed."""
    checkpoint_root(spark)
    stats = per_run_key_stats(bronze, contract).persist(StorageLevel.MEMORY_AND_DISK)
    silver = silver_table(bronze, contract).persist(StorageLevel.MEMORY_AND_DISK)
    gold = gold_counts(silver, clock, contract).persist(StorageLevel.MEMORY_AND_DISK)
    storage.write_ops(quality_rows(stats, gold, clock, contract), layout.quality)

    out = run_events(stats, silver, gold, events, stage, clock, ok_details, fail_details, contract)
    # One row per run, written and returned; checkpointed so the result needs
    # no recomputation.
    out = out.checkpoint()
    storage.write_ops(out, layout.events)
    for cached in (stats, silver, gold):
        cached.unpersist()
    return out.select(*storage.EVENT_COLUMNS)
