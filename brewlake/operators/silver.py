"""Silver: typed payload fields, one row per run and entity key.

Deduplication is a grouped ``max`` over the ordering key
``(source_ref, ingest_seq, raw_payload)``: Spark combines it map-side, so a key
repeated on a large share of the rows (a stuck source) shrinks to one row per
task before the shuffle instead of landing whole in one reducer.  Only the
entity key is read before the shuffle; survivors are parsed afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.contract import BREWERIES, DatasetContract
from brewlake.functions.json import field_text, with_json_object

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def to_double(text: Column) -> Column:
    """The text as a double when it is a decimal number, else null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def with_payload_key(bronze: DataFrame, contract: DatasetContract = BREWERIES, out: str = "_key") -> DataFrame:
    """Add the payload's key field as text (null when absent, JSON null or
    when the payload is not one JSON object)."""
    parsed = with_json_object(bronze, "raw_payload", "_obj")
    return parsed.withColumn(out, field_text("_obj", contract.source_key)).drop("_obj")


def typed_fields(obj: Column, contract: DatasetContract = BREWERIES) -> list[Column]:
    """The contract's silver columns read from a parsed payload object."""
    out = []
    for name in contract.silver_columns:
        value = field_text(obj, contract.source_field(name))
        if name in contract.numeric_fields:
            value = to_double(value)
        if name in contract.defaults:
            value = F.coalesce(value, F.lit(contract.defaults[name]))
        out.append(value.alias(name))
    return out


def has_key(key: Column) -> Column:
    """True for a non-empty key; false for ``""`` and null for a null key, so a
    ``max`` of it over a group is true exactly for groups with a real key."""
    return key.isNotNull() & (key != "")


def latest_versions(
    bronze: DataFrame, group_cols: list[str], contract: DatasetContract = BREWERIES, order_prefix=(),
    keyed_only: bool = False,
) -> DataFrame:
    """One survivor per group: the greatest ``(*order_prefix, source_ref,
    ingest_seq, raw_payload)``.  ``group_cols`` may use ``_key``, the payload key.

    With ``keyed_only``, groups whose payload key is null or ``""`` are dropped.
    The test is an aggregate of the group, not a filter on the parsed key:
    Spark pushes such a filter below the parse, which then runs twice per row.
    """
    keyed = with_payload_key(bronze, contract)
    order = F.struct(
        *order_prefix,
        F.col("source_ref").alias("source_ref"),
        F.col("ingest_seq").alias("ingest_seq"),
        F.col("raw_payload").alias("raw_payload"),
        F.col("landing_date").alias("landing_date"),
        F.col("run_id").alias("run_id"),
    )
    carried = {"source_ref", "ingest_seq", "raw_payload", "landing_date", "run_id"}
    aggs = [F.max(order).alias("_v")]
    if keyed_only:
        aggs.append(F.max(has_key(F.col("_key"))).alias("_keyed"))
    agg = keyed.groupBy(*group_cols).agg(*aggs)
    if keyed_only:
        agg = agg.where("_keyed")
    return agg.select(*[F.col(c) for c in group_cols if c not in carried], "_v.*")


def type_survivors(survivors: DataFrame, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Typed silver rows from survivor bronze rows, in contract column order."""
    parsed = with_json_object(survivors, "raw_payload", "_obj")
    return parsed.select(*typed_fields(F.col("_obj"), contract), "landing_date", "run_id")


def silver_table(bronze: DataFrame, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Type and deduplicate bronze: one row per run_id and payload key.

    All null keys of a run form one group and all ``""`` keys another.  The
    survivor is the row with the greatest ``(source_ref, ingest_seq,
    raw_payload)``, so the result does not depend on row order or partitioning.
    """
    survivors = latest_versions(bronze, ["run_id", "_key"], contract).drop("_key")
    return type_survivors(survivors, contract)
