"""Explicit schemas and readers for the stored layers and the run history.

Reading with a declared schema skips inference and keeps column types stable
whatever the files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


BRONZE = _schema(
    ("record_id", S), ("landing_date", S), ("run_id", S), ("ingested_at_utc", S),
    ("raw_payload", S), ("source_ref", S), ("ingest_seq", L),
)

SOURCE_PAGES = _schema(
    ("request_id", L), ("run_id", S), ("source_type", S), ("source_ref", S), ("page", I),
    ("per_page", I), ("max_pages", I), ("attempt", I), ("http_status", I), ("error", S),
    ("body", S), ("fetched_at", TS),
)

PROVENANCE = _schema(
    ("requested_source_mode", S), ("source_type", S), ("fallback_used", B),
    ("fallback_reason", S), ("source_api_base_url", S), ("sample_file", S),
    ("pages_requested", L), ("pages_with_data", L), ("records_fetched", L),
)

EXECUTION_EVENTS = _schema(
    ("layer", S), ("stage", S), ("status", S), ("run_id", S), ("records_in", L),
    ("records_out", L), ("details", S), ("event_timestamp_utc", S),
    *[(f.name, f.dataType) for f in PROVENANCE.fields],
)

QUALITY_RESULTS = _schema(
    ("layer", S), ("check_name", S), ("status", S), ("metric_name", S), ("metric_value", L),
    ("run_id", S), ("message", S), ("checked_at_utc", S),
)

GOLD_SNAPSHOTS = _schema(
    ("brewery_type", S), ("country", S), ("state_province", S), ("brewery_count", L),
    ("run_id", S), ("generated_at_utc", TS),
)

PIPELINE_SCHEDULES = _schema(
    ("stage", S), ("source_mode", S), ("cadence_minutes", I), ("sla_minutes", I),
    ("active_from", TS), ("active_to", TS), ("source_api_base_url", S), ("sample_file", S),
)

SCHEMAS = {
    "bronze_records": BRONZE,
    "source_pages": SOURCE_PAGES,
    "execution_events": EXECUTION_EVENTS,
    "quality_results": QUALITY_RESULTS,
    "gold_snapshots": GOLD_SNAPSHOTS,
    "pipeline_schedules": PIPELINE_SCHEDULES,
}


# Tables whose rows carry JSON text that every query parses.
PAYLOAD_TABLES = ("bronze_records", "source_pages")


def spread_rows(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the session's cores when the scan yields fewer
    splits than that (a file written as one large row group is read by one
    task).  Large inputs already have many splits and pass through unchanged,
    so this adds a shuffle only where it buys parallel parsing."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema; payload tables
    are spread over the session's cores when the scan alone would not."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return spread_rows(df) if name in PAYLOAD_TABLES else df


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])
