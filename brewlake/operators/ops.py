"""Run-history queries over the stored execution events.

A run may have several events (a rerun writes another one).  Its *current*
event is the one with the latest parsed time, parsed times beating unparseable
ones, remaining ties going to the greatest row by stored columns in table
order.  It is found with one grouped ``max`` over a struct, which Spark combines
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.labels import capitalize_first, run_status_label, stage_label, yes_no
from brewlake.functions.time import parse_utc_timestamp, utc_date, utc_text
from brewlake.operators.bronze import run_starts
from brewlake.operators.ranking import rank_by_time_desc
from brewlake.sources.tables import EXECUTION_EVENTS

EVENT_COLUMNS = tuple(f.name for f in EXECUTION_EVENTS.fields)


def with_event_time(events: DataFrame) -> DataFrame:
    """Events with ``event_time``, the parsed ``event_timestamp_utc``."""
    return events.withColumn("event_time", parse_utc_timestamp("event_timestamp_utc"))


def parse_timestamps(events: DataFrame) -> DataFrame:
    return events.select(
        "run_id", "stage", "event_timestamp_utc", parse_utc_timestamp("event_timestamp_utc").alias("event_time")
    )


def newest_struct(cols=EVENT_COLUMNS):
    return F.struct(F.col("event_time").alias("event_time"), *[F.col(c).alias(c) for c in cols])


def current_events(events: DataFrame) -> DataFrame:
    """One row per run_id: its current event's stored columns, ``event_time`` and
    ``events_for_run`` (all rows of the run, repeats included)."""
    timed = with_event_time(events)
    agg = timed.groupBy("run_id").agg(
        F.max(newest_struct()).alias("_e"), F.count(F.lit(1)).alias("events_for_run")
    )
    return agg.select(*[F.col(f"_e.{c}").alias(c) for c in EVENT_COLUMNS], "_e.event_time", "events_for_run")


def newest_event(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The newest event (greatest parsed time, then run_id, then the row by
    stored columns), overall or per ``by`` group."""
    timed = with_event_time(events)
    key = F.struct(F.col("event_time").alias("t"), F.col("run_id").alias("r"), newest_struct().alias("row"))
    grouped = timed.groupBy(*by) if by else timed.groupBy()
    agg = grouped.agg(F.max(key).alias("_n"))
    cols = [F.col(f"_n.row.{c}").alias(c) for c in EVENT_COLUMNS if not by or c not in by]
    return agg.select(
        *(by or []), *cols, F.col("_n.row.event_time").alias("event_time"), F.col("_n").isNotNull().alias("_found")
    )


def execution_history(events: DataFrame) -> DataFrame:
    """All events newest first with display labels; ``position`` ranks by time."""
    timed = with_event_time(events)
    ranked = rank_by_time_desc(timed, "event_time")
    return ranked.select(
        "position", "stage", run_status_label("status").alias("status"), "run_id", "records_in", "records_out",
        "details", "event_time", "source_type", yes_no("fallback_used").alias("fallback_used"),
        "fallback_reason", "pages_requested", "records_fetched",
    )


def stage_health_summary(events: DataFrame) -> DataFrame:
    """One line per stage over the current events of its runs."""
    cur = current_events(events)
    status = F.lower(F.col("status"))
    per_stage = cur.groupBy("stage").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(status == "failed").alias("failed_runs"),
        F.count_if(status == "success").alias("success_runs"),
        F.count_if(F.col("events_for_run") >= 2).alias("reruns"),
        F.max(F.when(status == "success", F.col("event_time"))).alias("last_success"),
        F.sum("records_in").cast("bigint").alias("records_in_total"),
    )
    spans = with_event_time(events).groupBy("stage").agg(
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")
    )
    return per_stage.join(spans, per_stage["stage"].eqNullSafe(spans["stage"])).select(
        per_stage["stage"], F.col("runs").cast("bigint").alias("runs"),
        F.col("failed_runs").cast("bigint").alias("failed_runs"),
        F.col("success_runs").cast("bigint").alias("success_runs"),
        F.col("reruns").cast("bigint").alias("reruns"), "first_event", "last_event", "last_success",
        "records_in_total",
    )


def fallback_rate_by_stage(events: DataFrame) -> DataFrame:
    """Per stage, how often current runs fell back from the API and why."""
    cur = current_events(events).where(F.col("source_type").isNotNull())
    fell = F.coalesce(F.col("fallback_used"), F.lit(False))
    agg = cur.groupBy("stage").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.lower("source_type") == "api").alias("api_runs"),
        F.count_if(fell).alias("fallback_runs"),
        F.count_if(fell & (F.col("fallback_reason") == "api_request_failed")).alias("request_failed"),
        F.count_if(fell & (F.col("fallback_reason") == "api_empty_response")).alias("empty_response"),
    )
    return agg.select(
        "stage", *[F.col(c).cast("bigint").alias(c) for c in ("runs", "api_runs", "fallback_runs", "request_failed", "empty_response")],
        (F.col("fallback_runs") / F.col("runs")).cast("double").alias("fallback_share"),
    )


def daily_run_counts(events: DataFrame) -> DataFrame:
    """Per stage and UTC day of current events: runs, failures, successes, volumes."""
    cur = current_events(events).where(F.col("event_time").isNotNull())
    status = F.lower(F.col("status"))
    return cur.groupBy("stage", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count_if(status == "failed").cast("bigint").alias("failed"),
        F.count_if(status == "success").cast("bigint").alias("succeeded"),
        F.sum("records_in").cast("bigint").alias("records_in"),
        F.sum("records_out").cast("bigint").alias("records_out"),
    )


def reconcile_event_volumes(bronze: DataFrame, events: DataFrame) -> DataFrame:
    """Runs whose current event's ``records_in`` differs from their bronze rows."""
    landed = bronze.groupBy("run_id").agg(F.count(F.lit(1)).alias("bronze_rows"))
    cur = current_events(events).select("run_id", "records_in")
    joined = landed.join(cur, "run_id", "full_outer")
    rows = F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("bigint")
    diff = rows - F.col("records_in")
    return joined.select(
        "run_id", rows.alias("bronze_rows"), "records_in", diff.alias("difference")
    ).where(F.col("difference").isNull() | (F.col("difference") != 0))


NA = "n/a"


def latest_execution(events: DataFrame) -> DataFrame:
    """The newest event as display text; fixed placeholders with no events.

    The global aggregate always yields exactly one row, even on empty input."""
    n = newest_event(events)

    def text(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(NA))

    has = F.col("_found")
    return n.select(
        text("stage").alias("stage"),
        F.coalesce(capitalize_first("status"), F.lit(NA)).alias("status"),
        text("records_in").alias("records_in"),
        text("records_out").alias("records_out"),
        F.when(has, text("details")).otherwise(F.lit("No execution event was found.")).alias("details"),
        F.coalesce(utc_text("event_time", "yyyy-MM-dd HH:mm 'UTC'"), F.lit(NA)).alias("timestamp"),
        text("source_type").alias("source_type"),
        F.when(F.col("fallback_used"), F.lit("yes")).otherwise(F.lit("no")).alias("fallback_used"),
        F.coalesce(F.col("fallback_reason"), F.lit("")).alias("fallback_reason"),
        text("pages_requested").alias("pages_requested"),
        text("records_fetched").alias("records_fetched"),
    )


def latest_run_id(events: DataFrame, quality: DataFrame, gold: DataFrame) -> DataFrame:
    """The newest run id from events, else checks, else gold, else 'n/a'.

    The three sources are stacked with a priority and reduced by one global
    ``max``: any event outranks any check row, which outranks any gold row."""
    candidates = (
        with_event_time(events).select(F.lit(3).alias("p"), F.col("event_time").alias("t"), "run_id")
        .unionByName(quality.select(F.lit(2).alias("p"), parse_utc_timestamp("checked_at_utc").alias("t"), "run_id"))
        .unionByName(gold.select(F.lit(1).alias("p"), F.col("generated_at_utc").alias("t"), "run_id"))
    )
    best = candidates.agg(F.max(F.struct("p", "t", "run_id")).alias("b"))
    return best.select(F.when(F.col("b").isNull(), F.lit(NA)).otherwise(F.col("b.run_id")).alias("run_id"))


def stage_labels(events: DataFrame, schedules: DataFrame) -> DataFrame:
    stages = events.select("stage").union(schedules.select("stage")).distinct()
    return stages.select("stage", stage_label("stage").alias("label"))


def source_label(events: DataFrame, api_name: str, root_label: str) -> DataFrame:
    """Per stage, which source fed its newest run."""
    n = newest_event(events, by=["stage"])
    st = F.lower(F.col("source_type"))
    label = (
        F.when(st == "api", F.lit(api_name))
        .when((st == "sample") & F.coalesce(F.col("fallback_used"), F.lit(False)), F.lit("Local Sample Dataset (API fallback)"))
        .when(st == "sample", F.lit("Local Sample Dataset"))
        .otherwise(F.lit(root_label))
    )
    return n.select("stage", label.alias("label"))


def execution_sentence(events: DataFrame) -> DataFrame:
    """The one-sentence status line of each stage's newest run."""
    n = newest_event(events, by=["stage"])
    label = stage_label("stage")
    ok = (F.lower(F.col("status")) == "success") & F.col("event_time").isNotNull()
    sentence = (
        F.when(ok, F.format_string("%s completed successfully on %s UTC.", label, utc_text("event_time", "yyyy-MM-dd HH:mm")))
        .when(F.col("status").isNotNull(), F.format_string("%s finished with status %s.", label, capitalize_first("status")))
        .otherwise(F.lit("No execution summary is available right now."))
    )
    return n.select("stage", sentence.alias("sentence"))


def run_latency_by_stage(bronze: DataFrame, events: DataFrame) -> DataFrame:
    """Per stage, minutes from each run's first landed bronze row (earliest
    parsed ingest time) to the time of its current event, to spot slow runs.

    ``runs`` counts the stage's current events; ``timed_runs`` those whose run
    has both times, over which the minimum, mean and maximum are taken;
    ``slowest_run_id`` is the timed run with the greatest latency (ties to the
    greatest run id).  Bronze is reduced to one row per run before the join.
    """
    starts = run_starts(bronze, "first_landed")
    cur = current_events(events).select("run_id", "stage", "event_time")
    minutes = (F.unix_micros("event_time") - F.unix_micros("first_landed")) / F.lit(60_000_000.0)
    timed = cur.join(starts, "run_id", "left").withColumn("_m", minutes)
    slowest = F.max(F.when(F.col("_m").isNotNull(), F.struct(F.col("_m").alias("m"), F.col("run_id").alias("r"))))
    agg = timed.groupBy("stage").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count("_m").cast("bigint").alias("timed_runs"),
        F.min("_m").alias("min_latency_minutes"),
        F.avg("_m").alias("avg_latency_minutes"),
        F.max("_m").alias("max_latency_minutes"),
        slowest.alias("_s"),
    )
    return agg.select(
        "stage", "runs", "timed_runs", "min_latency_minutes", "avg_latency_minutes", "max_latency_minutes",
        F.col("_s.r").alias("slowest_run_id"),
    )
