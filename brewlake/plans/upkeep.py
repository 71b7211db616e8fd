"""Jobs that keep stored layers whole and served gold trustworthy: finish runs that
stopped, rebuild gold that late rows outdated, and publish what passed its checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.contract import BREWERIES, DatasetContract
from brewlake.functions.time import parse_utc_timestamp
from brewlake.operators.gold import gold_counts
from brewlake.operators.ops import current_events
from brewlake.operators.quality import per_run_key_stats, quality_gate_verdict, quality_rows
from brewlake.operators.silver import silver_table
from brewlake.plans import storage
from brewlake.plans.keyed import read_keyed, replace_keys
from brewlake.plans.pipeline import FAIL_DETAILS, OK_DETAILS
from brewlake.plans.replay import run_events
from brewlake.plans.storage import Layout
from brewlake.session import checkpoint_root


def refresh_stale_gold(spark: SparkSession, bronze: DataFrame, path: str, clock: datetime, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Rebuild the stored gold at ``path`` of runs that received bronze rows after it was
    generated, and return the new rows.  Other runs' gold stays as it is.

    Times are compared as instants; those that do not parse make nothing stale."""
    checkpoint_root(spark)
    texts = bronze.select("run_id", "ingested_at_utc").distinct()
    landed = texts.groupBy("run_id").agg(F.max(parse_utc_timestamp("ingested_at_utc")).alias("landed"))
    built = storage.read_gold(spark, path, contract).groupBy("run_id").agg(F.min("generated_at_utc").alias("built"))
    stale = landed.join(built, "run_id").where("landed > built").select("run_id").checkpoint()
    fresh = gold_counts(silver_table(bronze.join(stale, "run_id", "left_semi"), contract), clock, contract)
    return replace_keys(fresh, path, "run_id", contract.gold_schema(), keys=stale)


SERVED = lambda contract: T.StructType([T.StructField("stage", T.StringType()), *contract.gold_schema().fields])
HELD_BACK = T.StructType().add("stage", "string").add("run_id", "string").add("generated_at_utc", "timestamp").add("reason", "string")


def promote_gold(
    spark: SparkSession, gold: DataFrame, quality: DataFrame, events: DataFrame, path: str, contract: DatasetContract = BREWERIES
) -> DataFrame:
    """Serve, per stage, the newest gold run that succeeded and passed its quality gate.

    Replaces the served rows under ``path`` of each stage that has such a run, all at
    once, and returns them; other stages keep what they serve.  Gold runs that are newer
    than the promoted one are listed with a reason, see :func:`held_back`."""
    checkpoint_root(spark)
    runs = gold.groupBy("run_id").agg(F.max("generated_at_utc").alias("generated_at_utc"))
    judged = (
        runs.join(current_events(events).select("run_id", "stage", F.lower("status").alias("status")), "run_id", "left")
        .join(quality_gate_verdict(quality).select("run_id", "gate_status"), "run_id", "left")
    )
    reason = (
        F.when(F.col("status").isNull(), F.lit("no run event")).when(F.col("status") != "success", F.lit("run did not succeed"))
        .when(F.col("gate_status").isNull(), F.lit("no checks")).when(F.col("gate_status") != "pass", F.lit("quality gate failed"))
    )
    judged = judged.select("stage", "run_id", "generated_at_utc", reason.alias("reason")).checkpoint()  # one row per run
    version = F.struct("generated_at_utc", "run_id")
    promoted = judged.where("reason is null").groupBy("stage").agg(F.max(version).alias("promoted"))
    newer = judged.join(promoted, "stage", "left").where(F.col("promoted").isNull() | (version > F.col("promoted")))
    replace_keys(newer.select(*HELD_BACK.names), f"{path}/held_back", "stage", HELD_BACK, whole=True)
    served = gold.join(promoted.select("stage", "promoted.run_id"), "run_id").select(*SERVED(contract).names)
    return replace_keys(served, f"{path}/served", "stage", SERVED(contract))


def served_gold(spark: SparkSession, path: str, contract: DatasetContract = BREWERIES) -> DataFrame | None:
    """What :func:`promote_gold` serves now; None before its first call."""
    return read_keyed(spark, f"{path}/served", "stage", SERVED(contract))


def held_back(spark: SparkSession, path: str) -> DataFrame | None:
    """Gold runs that the last promotion did not serve although they are newer, and why."""
    return read_keyed(spark, f"{path}/held_back", "stage", HELD_BACK)


def resume_unfinished_runs(
    spark: SparkSession, bronze: DataFrame, gold: DataFrame, quality: DataFrame, events: DataFrame, added: Layout,
    stage: str, clock: datetime, ok_details: str = OK_DETAILS, fail_details: str = FAIL_DETAILS, contract: DatasetContract = BREWERIES,
) -> DataFrame:
    """Finish landed runs that lack gold, check rows or a final event, from their stored
    bronze alone.

    Parts are looked for in the given tables and in ``added``, where the missing ones are
    written: gold first, then checks, then the event.  Each write replaces whole runs,
    so after a stop at any point the next call adds what is still missing, and nothing
    twice.  An event without ``records_out`` is one that a crash left behind.

    Returns, per unfinished run, the gold and check rows added and the new event's status.
    """
    checkpoint_root(spark)
    have = lambda old, new: old if new is None else old.select("run_id").unionByName(new.select("run_id"))
    golden = have(gold, read_keyed(spark, added.gold, "run_id", contract.gold_schema()))
    checked = have(quality, read_keyed(spark, added.quality, "run_id", storage.QUALITY_SCHEMA))
    ended = have(current_events(events).where(F.col("records_out").isNotNull()), read_keyed(spark, added.events, "run_id", storage.EVENT_SCHEMA))
    runs = bronze.select("run_id").distinct()
    for part, table in (("gold", golden), ("checks", checked), ("event", ended)):
        runs = runs.join(table.select("run_id", F.lit(True).alias(f"has_{part}")).distinct(), "run_id", "left")
    lacking = runs.where("has_gold is null or has_checks is null or has_event is null").checkpoint()  # one row per run
    lacks = lambda part: lacking.where(F.col(f"has_{part}").isNull()).select("run_id")

    rows = bronze.join(lacking, "run_id", "left_semi")
    silver = silver_table(rows, contract).checkpoint()
    stats = per_run_key_stats(rows, contract).checkpoint()
    built = gold_counts(silver, clock, contract)
    new_gold = storage.write_gold(built.join(lacks("gold"), "run_id", "left_semi").select(*contract.gold_schema().names), added.gold, contract)
    new_checks = quality_rows(stats, built, clock, contract).join(lacks("checks"), "run_id", "left_semi").checkpoint()
    storage.write_ops(new_checks, added.quality)
    new_events = run_events(stats, silver, built, events, stage, clock, ok_details, fail_details, contract)
    new_events = new_events.join(lacks("event"), "run_id", "left_semi").checkpoint()
    storage.write_ops(new_events, added.events)
    count = lambda table, name: table.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))
    return (
        lacking.select("run_id").join(count(new_gold, "gold_rows"), "run_id", "left").join(count(new_checks, "check_rows"), "run_id", "left")
        .join(new_events.select("run_id", F.col("status").alias("event_status")), "run_id", "left")
        .select("run_id", F.coalesce("gold_rows", F.lit(0)).alias("gold_rows"), F.coalesce("check_rows", F.lit(0)).alias("check_rows"), "event_status")
    )
