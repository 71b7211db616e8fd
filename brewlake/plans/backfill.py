"""Backfill: land every delivered API fetch run that bronze does not hold yet."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.operators.bronze import bronze_envelope
from brewlake.plans import storage
from brewlake.plans.keyed import try_read
from brewlake.session import checkpoint_root
from brewlake.sources.paged import delivered_records


def missing_landings(pages: DataFrame, landed_runs: DataFrame, ingested_at: datetime) -> DataFrame:
    """Bronze rows for delivered runs absent from ``landed_runs`` (a run_id
    column); the landing date is the UTC date of the run's first request."""
    first = pages.where(F.col("source_type") == "api").groupBy("run_id").agg(
        F.date_format(F.to_utc_timestamp(F.min("fetched_at"), F.current_timezone()), "yyyy-MM-dd").alias("landing_date")
    )
    records = delivered_records(pages).join(landed_runs, "run_id", "left_anti").join(first, "run_id")
    return bronze_envelope(
        records.select("run_id", "landing_date", "source_ref", F.col("seq").alias("ingest_seq"), "element"),
        ingested_at=ingested_at,
    )


def backfill_missing_landings(
    spark: SparkSession, pages: DataFrame, bronze: DataFrame, target_path: str, ingested_at: datetime
) -> DataFrame:
    """Append runs missing from ``bronze`` (and from what ``target_path``
    already holds) to the bronze store at ``target_path``; returns the rows
    appended now.  A second call appends nothing."""
    checkpoint_root(spark)
    landed = bronze.select("run_id")
    existing = try_read(spark, target_path, storage.BRONZE)
    if existing is not None:
        landed = landed.unionByName(existing.select("run_id"))
    new_rows = missing_landings(pages, landed.distinct(), ingested_at).checkpoint()
    storage.append_bronze(new_rows, target_path)
    return new_rows
