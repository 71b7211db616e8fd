"""Load the three serving tables (gold, checks, events) together.

Each table is a Parquet folder or a ``.csv`` export.  If any of the three is
missing under the chosen root, all three come from the fallback root, so the
set is always consistent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.functions.time import parse_utc_timestamp
from brewlake.plans.keyed import read_keyed, try_read
from brewlake.sources.csv_io import read_csv_typed
from brewlake.sources.tables import EXECUTION_EVENTS, GOLD_SNAPSHOTS, QUALITY_RESULTS

SCHEMAS = {"gold": GOLD_SNAPSHOTS, "quality": QUALITY_RESULTS, "events": EXECUTION_EVENTS}
# Default locations of the three tables under an output root.
DEFAULT_PATHS = {
    "gold": "gold/breweries_by_type_location",
    "quality": "ops/quality_results",
    "events": "ops/execution_events",
}


@dataclass(frozen=True)
class ServingTables:
    gold: DataFrame
    quality: DataFrame
    events: DataFrame
    root: str
    from_fallback: bool

    def row_counts(self) -> DataFrame:
        """One row per table: its name and row count (one grouped pass each)."""
        parts = [
            df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table"), "rows")
            for name, df in (("gold", self.gold), ("quality", self.quality), ("events", self.events))
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("table", F.lit(self.from_fallback).alias("from_fallback"), "rows")


def _load_one(spark: SparkSession, root: str, rel: str, schema: T.StructType) -> DataFrame | None:
    base = f"{root.rstrip('/')}/{rel}"
    df = read_keyed(spark, base, "run_id", schema)
    if df is not None:
        return df
    csv_path = base + ".csv"
    probe = try_read(spark, csv_path, T.StructType([T.StructField("_", T.StringType())]))
    if probe is None:
        return None
    times = [f.name for f in schema.fields if isinstance(f.dataType, T.TimestampType)]
    return read_csv_typed(spark, csv_path, schema, time_columns=times)


def load_serving_tables(
    spark: SparkSession, root: str, fallback_root: str | None = None, paths: dict | None = None,
    fallback_paths: dict | None = None,
) -> ServingTables:
    """Gold, checks and events under ``root`` (``<layer>/<table>`` as Parquet
    folders or ``.csv`` files); all three from ``fallback_root`` if any is
    missing.  Stored text times parse on read as ``event_time`` and
    ``checked_at``."""
    options = [(root, paths or DEFAULT_PATHS)]
    if fallback_root:
        options.append((fallback_root, fallback_paths or paths or DEFAULT_PATHS))
    for index, (candidate, rels) in enumerate(options):
        loaded = {k: _load_one(spark, candidate, rels[k], SCHEMAS[k]) for k in SCHEMAS}
        if all(v is not None for v in loaded.values()):
            return ServingTables(
                gold=loaded["gold"],
                quality=loaded["quality"].withColumn("checked_at", parse_utc_timestamp("checked_at_utc")),
                events=loaded["events"].withColumn("event_time", parse_utc_timestamp("event_timestamp_utc")),
                root=candidate,
                from_fallback=index > 0,
            )
    raise FileNotFoundError(f"serving tables missing under {root!r} and fallback {fallback_root!r}")
