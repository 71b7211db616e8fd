"""Monitoring rules over the ops tables, each a plain DataFrame query.

Every rule returns the same seven columns, so the alert feed is a union of the
rules.  Thresholds that the run history alone cannot supply (SLA moments,
schedule windows) are arguments.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.contract import CRITICAL_CHECKS
from brewlake.functions.time import parse_utc_timestamp, timestamp_literal
from brewlake.operators.ops import current_events, with_event_time
from brewlake.session import checkpoint_root

ALERT_COLUMNS = ("alert", "severity", "run_id", "subject", "observed", "threshold", "event_time")


def alert_rows(df: DataFrame, alert: str | Column, severity: str | Column, run_id, subject, observed, threshold, event_time) -> DataFrame:
    """Project rule hits onto the seven alert columns."""
    def lit_or(c):
        return F.lit(c) if isinstance(c, str) else c

    return df.select(
        lit_or(alert).alias("alert"),
        lit_or(severity).alias("severity"),
        F.col(run_id).cast("string").alias("run_id") if isinstance(run_id, str) else run_id.cast("string").alias("run_id"),
        (F.col(subject) if isinstance(subject, str) else subject).cast("string").alias("subject"),
        observed.cast("double").alias("observed"),
        threshold.cast("double").alias("threshold"),
        (F.col(event_time) if isinstance(event_time, str) else event_time).cast("timestamp").alias("event_time"),
    )


def alert_run_failure(events: DataFrame) -> DataFrame:
    """High: a run whose current event failed (a later successful rerun clears it)."""
    cur = current_events(events).where(F.lower("status") == "failed")
    return alert_rows(cur, "pipeline_failure", "high", "run_id", "stage", F.lit(None), F.lit(None), "event_time")


def alert_critical_quality(quality: DataFrame, critical: Sequence[str] = CRITICAL_CHECKS) -> DataFrame:
    """High: every check row that failed a critical check."""
    rows = quality.where((F.col("status") == "fail") & F.col("check_name").isin(*critical))
    return alert_rows(
        rows, "critical_quality", "high", "run_id", "check_name", F.col("metric_value"), F.lit(0),
        parse_utc_timestamp("checked_at_utc"),
    )


def ratio_below(part: Column, whole: Column, min_ratio: float) -> Column:
    """``part / whole < min_ratio`` compared exactly: the ratio is taken as the
    fraction its decimal text states (0.70 = 7/10) and both sides are whole
    numbers, so 7 of 10 at 0.70 does not fire and 41 of 59 does."""
    frac = Fraction(str(min_ratio))
    left = part.cast("decimal(38,0)") * F.lit(frac.denominator).cast("decimal(20,0)")
    right = whole.cast("decimal(38,0)") * F.lit(frac.numerator).cast("decimal(20,0)")
    return left < right


def volume_drops(cur: DataFrame, min_ratio: float, exempt_runs: Sequence[str]) -> DataFrame:
    """Volume-drop alerts over current events."""
    rows = cur.where((F.col("records_in") > 0) & F.col("records_out").isNotNull())
    if exempt_runs:
        rows = rows.where(~F.col("run_id").isin(*exempt_runs))
    fires = ratio_below(F.col("records_out"), F.col("records_in"), min_ratio)
    return alert_rows(
        rows.where(fires), "volume_drop", "medium", "run_id", "stage",
        F.col("records_out") / F.col("records_in"), F.lit(min_ratio), "event_time",
    )


def alert_volume_drop(events: DataFrame, min_ratio: float = 0.70, exempt_runs: Sequence[str] = ()) -> DataFrame:
    """Medium: a run kept less than ``min_ratio`` of its input records."""
    return volume_drops(current_events(events), min_ratio, exempt_runs)


def alert_layer_drop(events: DataFrame, gold: DataFrame, min_ratio: float = 0.70) -> DataFrame:
    """Medium: records lost from bronze to silver, or silver to gold, in a run."""
    cur = current_events(events)
    gold_total = gold.groupBy("run_id").agg(F.sum("brewery_count").alias("_gold"))
    j = cur.join(gold_total, "run_id", "left")
    b2s = j.where(
        (F.col("records_in") > 0) & F.col("records_out").isNotNull()
        & ratio_below(F.col("records_out"), F.col("records_in"), min_ratio)
    )
    s2g = j.where(
        (F.col("records_out") > 0) & F.col("_gold").isNotNull()
        & ratio_below(F.col("_gold"), F.col("records_out"), min_ratio)
    )
    return alert_rows(
        b2s, "layer_drop", "medium", "run_id", F.lit("bronze_to_silver"),
        F.col("records_out") / F.col("records_in"), F.lit(min_ratio), "event_time",
    ).unionByName(
        alert_rows(
            s2g, "layer_drop", "medium", "run_id", F.lit("silver_to_gold"),
            F.col("_gold") / F.col("records_out"), F.lit(min_ratio), "event_time",
        )
    )


def _active(schedules: DataFrame, at: Column) -> DataFrame:
    return schedules.where((F.col("active_from") <= at) & (F.col("active_to").isNull() | (F.col("active_to") > at)))


def alert_freshness(events: DataFrame, schedules: DataFrame, as_of: datetime) -> DataFrame:
    """Medium: an active stage whose newest event (any status, not after
    ``as_of``) is missing or older than its SLA."""
    at = timestamp_literal(as_of)
    latest = (
        with_event_time(events)
        .where(F.col("event_time").isNotNull() & (F.col("event_time") <= at))
        .groupBy("stage")
        .agg(F.max(F.struct("event_time", "run_id")).alias("_l"))
    )
    active = _active(schedules, at)
    j = active.join(latest, "stage", "left")
    elapsed = (F.unix_micros(at) - F.unix_micros(F.col("_l.event_time"))) / F.lit(60_000_000.0)
    fires = F.col("_l").isNull() | (elapsed > F.col("sla_minutes"))
    return alert_rows(
        j.where(fires), "freshness", "medium", F.col("_l.run_id"), "stage", elapsed,
        F.col("sla_minutes"), F.col("_l.event_time"),
    )


def schedule_slots(schedules: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Expected run slots per schedule row: ``active_from + k * cadence`` inside
    ``[start, end)`` and before ``active_to``.  Slots are generated per schedule
    row, so the work spreads over the schedules."""
    s, e = timestamp_literal(start), timestamp_literal(end)
    cad = F.col("cadence_minutes").cast("long") * 60_000_000
    af = F.unix_micros("active_from")
    lo = F.greatest(F.lit(0).cast("long"), F.ceil((F.unix_micros(s) - af) / cad).cast("long"))
    upper = F.least(F.unix_micros(e), F.coalesce(F.unix_micros("active_to"), F.unix_micros(e)))
    hi = F.ceil((upper - af) / cad).cast("long") - 1
    rows = schedules.where(F.col("cadence_minutes") > 0).select(
        "stage", "cadence_minutes", af.alias("_af"), cad.alias("_cad"), lo.alias("_lo"), hi.alias("_hi")
    ).where(F.col("_hi") >= F.col("_lo"))
    slots = rows.select("stage", "cadence_minutes", "_af", "_cad", F.explode(F.sequence("_lo", "_hi")).alias("k"))
    return slots.select(
        "stage", "cadence_minutes", "k",
        F.timestamp_micros(F.col("_af") + F.col("k") * F.col("_cad")).alias("slot_start"),
        F.col("_af").alias("_af"), F.col("_cad").alias("_cad"),
    )


def slot_activity(events: DataFrame, schedules: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Each slot with its events: count, successful count, greatest run id.

    Events are mapped to their slot number arithmetically and aggregated per
    (stage, slot) before meeting the slot table, so no range join is needed."""
    slots = schedule_slots(schedules, start, end)
    sched = schedules.where(F.col("cadence_minutes") > 0).select(
        "stage", F.unix_micros("active_from").alias("_af2"),
        (F.col("cadence_minutes").cast("long") * 60_000_000).alias("_cad2"),
    )
    ev = with_event_time(events).where(F.col("event_time").isNotNull())
    placed = ev.join(sched, "stage").select(
        "stage", "_af2", "_cad2", "run_id", "status",
        F.floor((F.unix_micros("event_time") - F.col("_af2")) / F.col("_cad2")).cast("long").alias("k"),
    ).where(F.col("k") >= 0)
    per_slot = placed.groupBy("stage", "_af2", "_cad2", "k").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.lower("status") == "success").alias("successes"),
        F.max("run_id").alias("run_id"),
    )
    cond = (
        (slots["stage"] == per_slot["stage"]) & (slots["_af"] == per_slot["_af2"])
        & (slots["_cad"] == per_slot["_cad2"]) & (slots["k"] == per_slot["k"])
    )
    return slots.join(per_slot, cond, "left").select(
        slots["stage"], slots["cadence_minutes"], slots["k"], slots["_af"], "slot_start",
        F.coalesce(per_slot["events"], F.lit(0)).alias("events"),
        F.coalesce(per_slot["successes"], F.lit(0)).alias("successes"),
        per_slot["run_id"],
    )


def alert_missing_run(events: DataFrame, schedules: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """A slot with no run (medium) or with runs but none successful (high)."""
    act = slot_activity(events, schedules, start, end)
    fired = act.where((F.col("events") == 0) | (F.col("successes") == 0))
    alert = F.when(F.col("events") == 0, F.lit("missing_run")).otherwise(F.lit("no_successful_run"))
    severity = F.when(F.col("events") == 0, F.lit("medium")).otherwise(F.lit("high"))
    return alert_rows(fired, alert, severity, "run_id", "stage", F.col("events"), F.lit(1), "slot_start")


def outage_windows(events: DataFrame, schedules: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Maximal runs of consecutive empty slots per stage, as outage windows.

    Gaps-and-islands: ``k - row_number()`` is constant along consecutive empty
    slots of one schedule."""
    act = slot_activity(events, schedules, start, end).where(F.col("events") == 0)
    w = Window.partitionBy("stage", "_af", "cadence_minutes").orderBy("k")
    islands = act.withColumn("_island", F.col("k") - F.row_number().over(w))
    agg = islands.groupBy("stage", "_af", "cadence_minutes", "_island").agg(
        F.min("slot_start").alias("window_start"), F.max("slot_start").alias("_last"),
        F.count(F.lit(1)).cast("bigint").alias("missing_slots"),
    )
    return agg.select(
        "stage", "window_start",
        (F.col("_last") + F.make_interval(mins=F.col("cadence_minutes"))).alias("window_end"),
        "missing_slots",
    )


def alert_quality_drift(
    quality: DataFrame, events: DataFrame, min_increase: int = 1, persist_runs: int = 3
) -> DataFrame:
    """Low when a missing-field or duplicate metric grows from the previous run
    of the same stage; medium when it and the ``persist_runs - 1`` runs before
    it all grew."""
    q = quality.where(F.col("metric_name").isin("missing_required_fields", "duplicate_primary_keys"))
    per_run = q.groupBy("run_id", "metric_name").agg(
        F.max("metric_value").alias("value"), F.min(parse_utc_timestamp("checked_at_utc")).alias("t")
    )
    # The run's least parsed checked time over all of its rows orders the series.
    run_time = quality.groupBy("run_id").agg(F.min(parse_utc_timestamp("checked_at_utc")).alias("_rt"))
    stage_of = current_events(events).select("run_id", "stage")
    series = per_run.join(run_time, "run_id").join(stage_of, "run_id").where(F.col("_rt").isNotNull())
    w = Window.partitionBy("stage", "metric_name").orderBy("_rt", "run_id")
    fired = series.withColumn("_prev", F.lag("value").over(w)).withColumn(
        "_fires", F.coalesce((F.col("value") - F.col("_prev")) >= min_increase, F.lit(False))
    )
    span = w.rowsBetween(-(persist_runs - 1), 0)
    streak = fired.withColumn("_streak", F.sum(F.col("_fires").cast("int")).over(span)).withColumn(
        "_len", F.count(F.lit(1)).over(span)
    )
    hits = streak.where("_fires")
    severity = F.when(
        (F.col("_streak") == persist_runs) & (F.col("_len") == persist_runs), F.lit("medium")
    ).otherwise(F.lit("low"))
    return alert_rows(
        hits, "quality_drift", severity, "run_id", "metric_name", F.col("value"),
        F.col("_prev") + F.lit(min_increase), "_rt",
    )


def alert_volume_anomaly(
    events: DataFrame, window: int = 14, minimum: int = 7, low: float = 0.5, high: float = 2.0
) -> DataFrame:
    """Medium: a run's input volume below ``low`` or above ``high`` times the
    median of the stage's previous ``window`` runs (with at least ``minimum``)."""
    cur = current_events(events).where(F.col("event_time").isNotNull())
    w = Window.partitionBy("stage").orderBy("event_time", "run_id").rowsBetween(-window, -1)
    hist = cur.withColumn("_h", F.collect_list("records_in").over(w))
    sorted_h = F.array_sort(F.col("_h"))
    n = F.size(sorted_h)
    mid_hi = F.try_element_at(sorted_h, (F.floor(n / 2) + 1).cast("int"))
    mid_lo = F.try_element_at(sorted_h, F.floor((n + 1) / 2).cast("int"))
    median = (mid_hi.cast("double") + mid_lo.cast("double")) / 2
    base = hist.withColumn("_base", median).where(F.size("_h") >= minimum)
    fires = (F.col("records_in") < F.lit(low) * F.col("_base")) | (F.col("records_in") > F.lit(high) * F.col("_base"))
    return alert_rows(base.where(fires), "volume_anomaly", "medium", "run_id", "stage", F.col("records_in"), F.col("_base"), "event_time")


def freshness_gaps(events: DataFrame, schedules: DataFrame) -> DataFrame:
    """Intervals between consecutive successful runs of a stage longer than its SLA."""
    cur = current_events(events).where((F.lower("status") == "success") & F.col("event_time").isNotNull())
    sla = schedules.groupBy("stage").agg(F.max("sla_minutes").alias("sla_minutes"))
    ok = cur.join(sla, "stage")
    w = Window.partitionBy("stage").orderBy("event_time", "run_id")
    pairs = ok.select("stage", "sla_minutes", F.lag("event_time").over(w).alias("gap_start"), F.col("event_time").alias("gap_end"))
    minutes = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(60_000_000.0)
    return pairs.where(F.col("gap_start").isNotNull()).select(
        "stage", "gap_start", "gap_end", minutes.alias("gap_minutes"), F.col("sla_minutes").cast("int").alias("sla_minutes")
    ).where(F.col("gap_minutes") > F.col("sla_minutes"))


def alert_feed(
    events: DataFrame, quality: DataFrame, gold: DataFrame, schedules: DataFrame,
    as_of: datetime, start: datetime, end: datetime,
) -> DataFrame:
    """All rule outputs in one table, each unchanged.  Rules on current events share one
    stored copy of them, a row per run, which is its own current event."""
    checkpoint_root(events.sparkSession)
    current = current_events(events).select(*events.columns).checkpoint()
    parts = [
        alert_run_failure(current),
        alert_critical_quality(quality),
        alert_volume_drop(current),
        alert_layer_drop(current, gold),
        alert_freshness(events, schedules, as_of),
        alert_missing_run(events, schedules, start, end),
        alert_quality_drift(quality, current),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
