"""Canonical payload text, so equal records compare equal as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.json import canonical_json, with_json_value


def canonical_payloads(bronze: DataFrame) -> DataFrame:
    """Each payload re-serialised with keys sorted at every depth, nulls kept,
    no white space and non-ASCII text written as itself; null when the payload
    is not valid JSON."""
    parsed = with_json_value(bronze.select("run_id", "ingest_seq", "source_ref", "raw_payload"), "raw_payload", "_v")
    return parsed.select("run_id", "ingest_seq", "source_ref", canonical_json("_v").alias("canonical"))
