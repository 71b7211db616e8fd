"""One best record per brewery from everything that was ever landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.contract import BREWERIES, DatasetContract
from brewlake.functions.json import field_text, with_json_object
from brewlake.operators.bronze import run_starts
from brewlake.operators.silver import has_key, to_double

POSITION = ("longitude", "latitude")


def master_records(bronze: DataFrame, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Per non-empty payload key, each field's value from the greatest version that has
    one, so a gap in a later delivery does not erase what was known.

    Versions are ordered by run start (runs without one last), run id, source, sequence
    and payload text.  Absent, JSON null and ``""`` are no values.  Longitude and
    latitude come together, from the greatest version in which both are decimal numbers.
    ``last_run_id`` is the greatest version's run.

    A brewery is mostly delivered unchanged: equal records are first reduced to their
    greatest version, so the step that compares versions field by field meets one row
    per change, not per delivery.
    """
    fields = [c for c in contract.silver_columns if c != contract.key and c not in POSITION]
    parsed = with_json_object(bronze, "raw_payload", "_obj")
    text = lambda c: field_text("_obj", contract.source_field(c))
    known = lambda value: F.when(value != "", value)
    typed = parsed.select(
        text(contract.key).alias(contract.key), *[known(text(c)).alias(c) for c in fields], *[to_double(text(c)).alias(c) for c in POSITION],
        "run_id", "source_ref", "ingest_seq", "raw_payload")
    version = F.struct("source_ref", "ingest_seq", "raw_payload")
    record = [contract.key, *fields, *POSITION]
    per_run = typed.groupBy("run_id", *record).agg(F.max(version).alias("version"), F.max(has_key(F.col(contract.key))).alias("keyed")).where("keyed")
    placed = per_run.join(run_starts(bronze, "start"), "run_id", "left").withColumn(
        "version", F.struct(F.col("start").isNull().alias("no_start"), "start", "run_id", "version"))
    records = placed.groupBy(*record).agg(F.max("version").alias("version"))
    newest = lambda value, has: F.max_by(value, F.when(has, F.col("version")))
    best = records.groupBy(contract.key).agg(
        *[newest(F.col(c), F.col(c).isNotNull()).alias(c) for c in fields],
        newest(F.struct(*POSITION), F.col(POSITION[0]).isNotNull() & F.col(POSITION[1]).isNotNull()).alias("at"),
        F.max("version").alias("last"))
    return best.select(*[F.col(f"at.{c}").alias(c) if c in POSITION else F.col(c) for c in contract.silver_columns],
                       F.col("last.run_id").alias("last_run_id"))
