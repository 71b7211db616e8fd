"""Data-quality checks of landed runs and the quality gate.

All checks are grouped aggregates.  Per-row facts (missing cells, the record
key) are reduced map-side to one row per (run, key) before the shuffle, so a key
repeated on a large share of the rows costs one row per task, not one reducer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.contract import BREWERIES, CRITICAL_CHECKS, DatasetContract
from brewlake.functions.json import field_text, with_json_object
from brewlake.functions.time import timestamp_literal

DUPLICATE_FOUND = "Duplicate record_id values found in bronze."
DUPLICATE_NONE = "No duplicates found in bronze."
NEGATIVE_MESSAGE = "Gold aggregations must not produce negative counts."
GATE_PREFIX = "Critical quality checks failed: "


def _gap_columns(contract: DatasetContract) -> list[Column]:
    """One 0/1 column per required field: absent, JSON null or '' (reads the
    parsed payload column ``_obj``)."""
    obj = F.col("_obj")
    out = []
    for name in contract.required_fields:
        value = field_text(obj, contract.source_field(name))
        out.append(F.when(value.isNull() | (value == ""), 1).otherwise(0).alias(f"_gap_{name}"))
    return out


def per_run_key_stats(bronze: DataFrame, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Per run: bronze rows, missing cells per required field, and repeated keys.

    One pass over bronze: rows are first combined per (run_id, record_id), then
    per run."""
    gaps = [f"_gap_{n}" for n in contract.required_fields]
    per_key = (
        with_json_object(bronze.select("run_id", "record_id", "raw_payload"), "raw_payload", "_obj")
        .select("run_id", "record_id", *_gap_columns(contract))
        .groupBy("run_id", "record_id")
        .agg(F.count(F.lit(1)).alias("_rows"), *[F.sum(g).alias(g) for g in gaps])
    )
    nonempty = F.col("record_id") != ""
    repeated = nonempty & (F.col("_rows") >= 2)
    return per_key.groupBy("run_id").agg(
        F.sum("_rows").alias("bronze_rows"),
        *[F.sum(g).cast("bigint").alias(g) for g in gaps],
        F.count_if(repeated).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("_rows"))), F.lit(0)).alias("_rows_with_repeats"),
    )


def required_field_gaps(bronze: DataFrame, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Per run and required field, rows where the field is absent, JSON null or
    ''; an unparseable payload is a gap in every field; zeros are kept."""
    stats = per_run_key_stats(bronze, contract)
    pairs = [F.struct(F.lit(n).alias("field"), F.col(f"_gap_{n}").alias("gaps")) for n in contract.required_fields]
    return stats.select("run_id", F.explode(F.array(*pairs)).alias("g")).select(
        "run_id", "g.field", F.col("g.gaps").cast("bigint").alias("gaps")
    )


def duplicate_keys(bronze: DataFrame, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Per run: non-empty keys on two or more rows and the extra rows they bring."""
    stats = per_run_key_stats(bronze, contract)
    return stats.select(
        "run_id",
        F.col("repeated_keys").cast("bigint").alias("repeated_keys"),
        (F.col("_rows_with_repeats") - F.col("repeated_keys")).cast("bigint").alias("extra_rows"),
        (F.col("repeated_keys") > 0).alias("has_duplicates"),
    )


def negative_counts_per_run(gold: DataFrame, count_col: str = "brewery_count") -> DataFrame:
    """Per gold run: all rows, negative-count rows, zero-count rows and a status."""
    return gold.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(count_col) < 0).alias("negative_rows"),
        F.count_if(F.col(count_col) == 0).alias("zero_rows"),
    ).select(
        "run_id", "rows", "negative_rows", "zero_rows",
        F.when(F.col("negative_rows") > 0, F.lit("fail")).otherwise(F.lit("pass")).alias("status"),
    )


def _status(metric: Column) -> Column:
    return F.when(metric > 0, F.lit("fail")).otherwise(F.lit("pass"))


def quality_rows(
    stats: DataFrame, gold: DataFrame, checked_at: datetime, contract: DatasetContract = BREWERIES
) -> DataFrame:
    """The three check rows per run from per-run key stats and the run's gold."""
    negatives = gold.groupBy("run_id").agg(F.count_if(F.col(contract.count_column) < 0).alias("_neg"))
    wide = stats.join(negatives, "run_id", "left")
    gaps = [F.col(f"_gap_{n}") for n in contract.required_fields]
    missing = sum(gaps[1:], gaps[0])
    message = F.format_string(
        "{" + ", ".join(f'"{n}": %d' for n in contract.required_fields) + "}", *gaps
    )
    dup = F.when(F.col("repeated_keys") > 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    neg = F.coalesce(F.col("_neg"), F.lit(0)).cast("bigint")
    checks = F.array(
        F.struct(F.lit("silver").alias("layer"), F.lit("required_fields").alias("check_name"),
                 F.lit("missing_required_fields").alias("metric_name"), missing.cast("bigint").alias("metric_value"),
                 message.alias("message")),
        F.struct(F.lit("bronze").alias("layer"), F.lit("duplicate_primary_keys").alias("check_name"),
                 F.lit("duplicate_primary_keys").alias("metric_name"), dup.alias("metric_value"),
                 F.when(dup > 0, F.lit(DUPLICATE_FOUND)).otherwise(F.lit(DUPLICATE_NONE)).alias("message")),
        F.struct(F.lit("gold").alias("layer"), F.lit("negative_brewery_count").alias("check_name"),
                 F.lit("negative_brewery_count").alias("metric_name"), neg.alias("metric_value"),
                 F.lit(NEGATIVE_MESSAGE).alias("message")),
    )
    return wide.select("run_id", F.inline(checks)).select(
        "layer", "check_name", _status(F.col("metric_value")).alias("status"), "metric_name", "metric_value",
        "run_id", "message", timestamp_literal(checked_at).alias("checked_at_utc"),
    )


def run_quality_checks(
    bronze: DataFrame, gold: DataFrame, checked_at: datetime, contract: DatasetContract = BREWERIES
) -> DataFrame:
    """Three check rows per landed run: missing required cells (before
    deduplication), repeated non-empty bronze keys, negative gold counts."""
    return quality_rows(per_run_key_stats(bronze, contract), gold, checked_at, contract)


def failed_critical_checks(quality: DataFrame, critical=CRITICAL_CHECKS) -> DataFrame:
    """Check rows whose status is exactly 'fail' and whose name is critical."""
    return quality.where((F.col("status") == "fail") & F.col("check_name").isin(*critical))


def quality_gate_verdict(quality: DataFrame, critical=CRITICAL_CHECKS) -> DataFrame:
    """Per run: gate status, the number of failing critical rows, and a message
    naming them (sorted, repeats kept); null message when the gate passes."""
    failing = (F.col("status") == "fail") & F.col("check_name").isin(*critical)
    names = F.sort_array(F.collect_list(F.when(failing, F.col("check_name"))))
    agg = quality.where(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.count_if(failing).alias("failed_checks"), names.alias("_names")
    )
    return agg.select(
        "run_id",
        F.when(F.col("failed_checks") > 0, F.lit("fail")).otherwise(F.lit("pass")).alias("gate_status"),
        F.col("failed_checks").cast("bigint").alias("failed_checks"),
        F.when(F.col("failed_checks") > 0, F.concat(F.lit(GATE_PREFIX), F.array_join("_names", ", "))).alias("message"),
    )


def malformed_payloads(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose payload is not exactly one JSON object."""
    parsed = with_json_object(bronze, "raw_payload", "_obj")
    return parsed.where(F.col("_obj").isNull()).select(
        "run_id", "landing_date", "source_ref", "ingest_seq", "record_id",
        F.length("raw_payload").cast("bigint").alias("payload_length"),
    )


def payload_field_profile(bronze: DataFrame, known_fields=BREWERIES.payload_fields) -> DataFrame:
    """Per landing date and top-level payload field: rows that have it, rows
    where it is JSON null, rows where it is not text, and whether it is known."""
    from brewlake.functions.json import variant_kind

    parsed = with_json_object(bronze.select("landing_date", "raw_payload"), "raw_payload", "_obj")
    fields = F.try_variant_get(F.col("_obj"), "$", "map<string,variant>")
    exploded = parsed.select("landing_date", F.explode(fields).alias("field", "value"))
    kind = variant_kind(F.col("value"))
    return exploded.groupBy("landing_date", "field").agg(
        F.count(F.lit(1)).alias("present_rows"),
        F.count_if(kind == "VOID").alias("null_rows"),
        F.count_if((kind != "VOID") & (kind != "STRING")).alias("non_text_rows"),
    ).select(
        "landing_date", "field", "present_rows", "null_rows", "non_text_rows",
        F.col("field").isin(*known_fields).alias("known"),
    )


def late_landings(bronze: DataFrame, late_minutes: int = 60) -> DataFrame:
    """Runs part of whose rows landed more than ``late_minutes`` after the run's
    first landed row.  Rows are first combined per (run, ingest time), of which
    a run has only a few, so the per-run step is small."""
    from brewlake.functions.time import parse_utc_timestamp

    per_time = bronze.groupBy("run_id", F.col("ingested_at_utc")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("landing_date").alias("_ld")
    ).withColumn("_t", parse_utc_timestamp("ingested_at_utc"))
    per_instant = per_time.groupBy("run_id", "_t").agg(F.sum("_n").alias("_n"), F.min("_ld").alias("_ld"))
    first = per_instant.groupBy("run_id").agg(
        F.min("_t").alias("first_ingested"), F.max("_t").alias("last_ingested"),
        F.sum("_n").alias("rows"), F.min("_ld").alias("landing_date"),
    )
    late = per_instant.join(first, "run_id").groupBy("run_id").agg(
        F.coalesce(
            F.sum(F.when(F.col("_t") > F.col("first_ingested") + F.make_interval(mins=F.lit(late_minutes)), F.col("_n"))),
            F.lit(0),
        ).alias("late_rows")
    )
    return first.join(late, "run_id").where(F.col("late_rows") > 0).select(
        "run_id", "landing_date", F.col("rows").cast("bigint").alias("rows"),
        F.col("late_rows").cast("bigint").alias("late_rows"), "first_ingested", "last_ingested",
    )


def top_repeated_record_ids(bronze: DataFrame, k: int = 10) -> DataFrame:
    """Keys on the most bronze rows: every key with fewer than ``k`` keys above
    it (ties at the boundary kept).  The k-th largest count is found with a
    per-partition top-k; positions come from the few distinct counts above it."""
    from pyspark.sql import Window

    per_run = bronze.where(F.col("record_id") != "").groupBy("record_id", "run_id").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_run.groupBy("record_id").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("runs")
    )
    kth = per_key.select("rows").orderBy(F.col("rows").desc()).limit(k).agg(F.min("rows").alias("_t"))
    cand = per_key.join(F.broadcast(kth), F.col("rows") >= F.col("_t")).drop("_t")
    counts = cand.groupBy("rows").agg(F.count(F.lit(1)).alias("_c"))
    above = Window.orderBy(F.col("rows").desc()).rowsBetween(Window.unboundedPreceding, -1)
    pos = counts.select("rows", (F.coalesce(F.sum("_c").over(above), F.lit(0)) + 1).cast("bigint").alias("position"))
    return cand.join(F.broadcast(pos), "rows").where(F.col("position") <= k).select(
        "record_id", "rows", "runs", "position"
    )


def coordinate_cast_failures(bronze: DataFrame, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Per run: silver rows and their coordinate cells that are missing,
    unparseable, or parsed but out of range, judged on the survivor's payload."""
    from brewlake.operators.silver import DECIMAL_NUMBER, latest_versions

    survivors = with_json_object(
        latest_versions(bronze, ["run_id", "_key"], contract).drop("_key"), "raw_payload", "_obj"
    )
    obj = F.col("_obj")
    lon, lat = field_text(obj, "longitude"), field_text(obj, "latitude")
    lon_ok, lat_ok = lon.rlike(DECIMAL_NUMBER), lat.rlike(DECIMAL_NUMBER)
    lon_d, lat_d = lon.try_cast("double"), lat.try_cast("double")
    cells = survivors.select(
        "run_id",
        (lon.isNull().cast("int") + lat.isNull().cast("int")).alias("_missing"),
        ((lon.isNotNull() & ~lon_ok).cast("int") + (lat.isNotNull() & ~lat_ok).cast("int")).alias("_bad"),
        (F.coalesce(lon_ok & ((lon_d < -180) | (lon_d > 180)), F.lit(False)).cast("int")
         + F.coalesce(lat_ok & ((lat_d < -90) | (lat_d > 90)), F.lit(False)).cast("int")).alias("_out"),
    )
    return cells.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.sum("_missing").cast("bigint").alias("missing"),
        F.sum("_bad").cast("bigint").alias("unparseable"),
        F.sum("_out").cast("bigint").alias("out_of_range"),
    )
