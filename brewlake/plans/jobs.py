"""Runnable jobs: each reads the stored tables under ``root`` and returns the
query's DataFrame, with the default parameters listed below.

``root`` is a folder holding one ``<table>.parquet`` per stored table
(``bronze_records``, ``source_pages``, ``execution_events``,
``quality_results``, ``gold_snapshots``, ``pipeline_schedules``).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from brewlake.operators import alerts, gold, ops, quality, serving, silver
from brewlake.sources import json_array, paged
from brewlake.sources.tables import read_table

# Default run context: a fixed clock keeps every job's output reproducible.
CLOCK = datetime(2024, 6, 1, tzinfo=timezone.utc)
# Monitoring window over the stored history.
WINDOW_START = datetime(2024, 3, 1, tzinfo=timezone.utc)
WINDOW_END = datetime(2024, 6, 1, tzinfo=timezone.utc)
AS_OF = datetime(2024, 6, 1, tzinfo=timezone.utc)
API_DISPLAY_NAME = "Brewery API"
ROOT_LABEL = "Output Root"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---- silver and gold -------------------------------------------------------

def silver_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed, deduplicated silver rows of every landed run."""
    return silver.silver_table(_t(spark, root, "bronze_records"))


def gold_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct breweries per run, type, country and state."""
    return gold.gold_counts(silver.silver_table(_t(spark, root, "bronze_records")), CLOCK)


def gold_rollup(spark: SparkSession, root: str) -> DataFrame:
    return gold.gold_rollup(_t(spark, root, "gold_snapshots"))


def gold_run_diff(spark: SparkSession, root: str) -> DataFrame:
    return serving.gold_run_diff(_t(spark, root, "gold_snapshots"), _t(spark, root, "execution_events"))


# ---- data quality ----------------------------------------------------------

def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    bronze = _t(spark, root, "bronze_records")
    g = gold.gold_counts(silver.silver_table(bronze), CLOCK)
    return quality.run_quality_checks(bronze, g, CLOCK)


def required_field_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.required_field_gaps(_t(spark, root, "bronze_records"))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(_t(spark, root, "bronze_records"))


def quality_gate_verdict(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_gate_verdict(_t(spark, root, "quality_results"))


def negative_gold_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.negative_counts_per_run(_t(spark, root, "gold_snapshots"))


def malformed_payloads(spark: SparkSession, root: str) -> DataFrame:
    return quality.malformed_payloads(_t(spark, root, "bronze_records"))


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.payload_field_profile(_t(spark, root, "bronze_records"))


def coordinate_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    return quality.coordinate_cast_failures(_t(spark, root, "bronze_records"))


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_landings(_t(spark, root, "bronze_records"))


def top_repeated_record_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.top_repeated_record_ids(_t(spark, root, "bronze_records"))


def canonical_payloads(spark: SparkSession, root: str) -> DataFrame:
    from brewlake.operators.canonical import canonical_payloads as run

    return run(_t(spark, root, "bronze_records"))


# ---- run history -----------------------------------------------------------

def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_timestamps(_t(spark, root, "execution_events"))


def execution_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.execution_history(_t(spark, root, "execution_events"))


def stage_health_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.stage_health_summary(_t(spark, root, "execution_events"))


def fallback_rate_by_stage(spark: SparkSession, root: str) -> DataFrame:
    return ops.fallback_rate_by_stage(_t(spark, root, "execution_events"))


def daily_run_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_run_counts(_t(spark, root, "execution_events"))


def reconcile_event_volumes(spark: SparkSession, root: str) -> DataFrame:
    return ops.reconcile_event_volumes(_t(spark, root, "bronze_records"), _t(spark, root, "execution_events"))


def latest_execution(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_execution(_t(spark, root, "execution_events"))


def latest_run_id(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_run_id(
        _t(spark, root, "execution_events"), _t(spark, root, "quality_results"), _t(spark, root, "gold_snapshots")
    )


def stage_label(spark: SparkSession, root: str) -> DataFrame:
    return ops.stage_labels(_t(spark, root, "execution_events"), _t(spark, root, "pipeline_schedules"))


def source_label(spark: SparkSession, root: str) -> DataFrame:
    return ops.source_label(_t(spark, root, "execution_events"), API_DISPLAY_NAME, ROOT_LABEL)


def execution_sentence(spark: SparkSession, root: str) -> DataFrame:
    return ops.execution_sentence(_t(spark, root, "execution_events"))


def quality_detail(spark: SparkSession, root: str) -> DataFrame:
    return serving.quality_detail(_t(spark, root, "quality_results"))


# ---- serving ---------------------------------------------------------------

def filter_gold(spark: SparkSession, root: str) -> DataFrame:
    return serving.filter_gold(_t(spark, root, "gold_snapshots"))


def counts_by_type(spark: SparkSession, root: str) -> DataFrame:
    return serving.counts_by_type(_t(spark, root, "gold_snapshots"))


def counts_by_state(spark: SparkSession, root: str) -> DataFrame:
    return serving.counts_by_state(_t(spark, root, "gold_snapshots"))


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return serving.kpi_summary(_t(spark, root, "gold_snapshots"), _t(spark, root, "quality_results"))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    return serving.filter_options(_t(spark, root, "gold_snapshots"))


def checks_by_layer_status(spark: SparkSession, root: str) -> DataFrame:
    return serving.checks_by_layer_status(_t(spark, root, "quality_results"))


def quality_by_layer(spark: SparkSession, root: str) -> DataFrame:
    return serving.quality_by_layer(_t(spark, root, "quality_results"))


def health_state(spark: SparkSession, root: str) -> DataFrame:
    return serving.health_state(_t(spark, root, "quality_results"), _t(spark, root, "execution_events"))


# ---- alerts ----------------------------------------------------------------

def alert_run_failure(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_run_failure(_t(spark, root, "execution_events"))


def alert_critical_quality(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_critical_quality(_t(spark, root, "quality_results"))


def alert_volume_drop(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_volume_drop(_t(spark, root, "execution_events"))


def alert_layer_drop(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_layer_drop(_t(spark, root, "execution_events"), _t(spark, root, "gold_snapshots"))


def alert_freshness(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_freshness(_t(spark, root, "execution_events"), _t(spark, root, "pipeline_schedules"), AS_OF)


def alert_missing_run(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_missing_run(
        _t(spark, root, "execution_events"), _t(spark, root, "pipeline_schedules"), WINDOW_START, WINDOW_END
    )


def alert_quality_drift(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_quality_drift(_t(spark, root, "quality_results"), _t(spark, root, "execution_events"))


def alert_volume_anomaly(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_volume_anomaly(_t(spark, root, "execution_events"))


def alert_feed(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_feed(
        _t(spark, root, "execution_events"), _t(spark, root, "quality_results"), _t(spark, root, "gold_snapshots"),
        _t(spark, root, "pipeline_schedules"), AS_OF, WINDOW_START, WINDOW_END,
    )


def freshness_gaps(spark: SparkSession, root: str) -> DataFrame:
    return alerts.freshness_gaps(_t(spark, root, "execution_events"), _t(spark, root, "pipeline_schedules"))


def outage_windows(spark: SparkSession, root: str) -> DataFrame:
    return alerts.outage_windows(
        _t(spark, root, "execution_events"), _t(spark, root, "pipeline_schedules"), WINDOW_START, WINDOW_END
    )


# ---- sources ---------------------------------------------------------------

def scan_json_array(spark: SparkSession, root: str) -> DataFrame:
    return json_array.scan_json_array(_t(spark, root, "source_pages"))


def page_fetch_stats(spark: SparkSession, root: str) -> DataFrame:
    return paged.page_fetch_stats(_t(spark, root, "source_pages"))


def scan_paged_rest(spark: SparkSession, root: str) -> DataFrame:
    return paged.scan_paged_rest(_t(spark, root, "source_pages"))


def source_fallback(spark: SparkSession, root: str) -> DataFrame:
    return paged.source_fallback(_t(spark, root, "source_pages"))


# ---- approximate baselines ---------------------------------------------------

def approx_distinct_breweries_by_location(spark: SparkSession, root: str) -> DataFrame:
    from brewlake.operators.approx import approx_distinct_by_location

    return approx_distinct_by_location(_t(spark, root, "bronze_records"))


def approx_volume_quantiles_by_stage(spark: SparkSession, root: str) -> DataFrame:
    from brewlake.operators.approx import approx_volume_quantiles

    return approx_volume_quantiles(_t(spark, root, "execution_events"))


def brewery_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Per brewery and run, the fields changed since the brewery's previous run."""
    from brewlake.operators.history import change_log

    return change_log(_t(spark, root, "bronze_records"))


def gold_location_grains_current(spark: SparkSession, root: str) -> DataFrame:
    """Breweries of the current silver table per country and per country and state."""
    from brewlake.plans.merge import current_silver

    return gold.location_grains(current_silver(_t(spark, root, "bronze_records")))


def run_latency_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Per stage, minutes from a run's first landed row to its current event."""
    return ops.run_latency_by_stage(_t(spark, root, "bronze_records"), _t(spark, root, "execution_events"))


def run_key_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per landed run, breweries new, dropped and retained since the previous run."""
    from brewlake.operators.history import run_key_churn as churn

    return churn(_t(spark, root, "bronze_records"))


def stage_key_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per landed run, breweries new, dropped and retained since the stage's previous run."""
    from brewlake.operators.history import stage_key_churn as churn

    return churn(_t(spark, root, "bronze_records"), _t(spark, root, "execution_events"))


def brewery_master_records(spark: SparkSession, root: str) -> DataFrame:
    """One best record per brewery from its whole landed history."""
    from brewlake.operators.master import master_records

    return master_records(_t(spark, root, "bronze_records"))


def failure_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Each stage's failed runs as incidents with start, recovery and failed checks."""
    from brewlake.operators.incidents import failure_incidents as incidents

    return incidents(_t(spark, root, "execution_events"), _t(spark, root, "quality_results"))


def gold_history(spark: SparkSession, root: str) -> DataFrame:
    """Known breweries per landing date, type, country and state."""
    from brewlake.operators import delivery

    return delivery.gold_history(_t(spark, root, "bronze_records"))


def delisted_breweries(spark: SparkSession, root: str) -> DataFrame:
    """Per brewery, how many runs its sources have made since they last delivered it."""
    from brewlake.operators import delivery

    return delivery.delisted(_t(spark, root, "bronze_records"))
