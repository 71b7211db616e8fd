"""Failed runs grouped into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.contract import CRITICAL_CHECKS
from brewlake.operators.ops import current_events
from brewlake.operators.quality import failed_critical_checks


def failure_incidents(events: DataFrame, quality: DataFrame) -> DataFrame:
    """Per stage, each longest sequence of failed runs without a success between them,
    with the run that ended it, the minutes until then, and the critical checks that
    failed.

    Runs go by their current event's time, then run id; runs whose time does not parse
    or that neither failed nor succeeded are ignored.  A success belongs to the failures
    since the one before it, so one grouping gives both ends of an incident.  A stage's
    window holds one row per run.
    """
    status = F.lower("status")
    runs = current_events(events).where(F.col("event_time").isNotNull() & status.isin("failed", "success")).select(
        "stage", "run_id", "event_time", (status == "failed").alias("failed"))
    checks = failed_critical_checks(quality).groupBy("run_id").agg(F.collect_set("check_name").alias("checks"))
    before = Window.partitionBy("stage").orderBy("event_time", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = runs.withColumn("incident", F.coalesce(F.count_if(~F.col("failed")).over(before), F.lit(0))).join(checks, "run_id", "left")
    run, failed = F.struct("event_time", "run_id"), F.col("failed")
    named = [F.max(F.when(failed & F.array_contains("checks", c), F.lit(c))) for c in sorted(CRITICAL_CHECKS)]
    found = numbered.groupBy("stage", "incident").agg(
        F.min(F.when(failed, run)).alias("first"), F.count_if(failed).alias("failed_runs"),
        F.max(F.when(~failed, run)).alias("end"), F.concat_ws(", ", *named).alias("failed_checks")).where("failed_runs > 0")
    minutes = (F.unix_micros("end.event_time") - F.unix_micros("first.event_time")) / 60_000_000
    return found.select(
        "stage", F.col("first.run_id").alias("first_run_id"), F.col("first.event_time").alias("opened_at"), "failed_runs",
        F.col("end.event_time").alias("resolved_at"), F.col("end.run_id").alias("resolved_run_id"),
        minutes.alias("minutes_to_recover"), "failed_checks")
