"""Bronze: the lineage envelope around every landed source record."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.json import canonical_json, record_key
from brewlake.functions.time import iso_utc_text, parse_utc_timestamp

BRONZE_COLUMNS = (
    "record_id", "landing_date", "run_id", "ingested_at_utc", "raw_payload", "source_ref", "ingest_seq",
)


def bronze_envelope(
    records: DataFrame,
    landing_date: str | None = None,
    run_id: str | None = None,
    ingested_at: datetime | None = None,
    key: str = "id",
) -> DataFrame:
    """Wrap source records in the bronze envelope; nothing is dropped.

    ``records`` holds ``element`` (VARIANT), ``source_ref`` and ``ingest_seq``,
    and may carry its own ``run_id`` / ``landing_date`` / ``ingested_at_utc``
    columns (one batch per fetch run); arguments given here override them.
    """
    cols = {
        "record_id": record_key("element", key),
        "landing_date": F.lit(landing_date) if landing_date is not None else F.col("landing_date"),
        "run_id": F.lit(run_id) if run_id is not None else F.col("run_id"),
        "ingested_at_utc": (
            F.lit(iso_utc_text(ingested_at)) if ingested_at is not None else F.col("ingested_at_utc")
        ),
        "raw_payload": canonical_json("element"),
        "source_ref": F.col("source_ref"),
        "ingest_seq": F.col("ingest_seq").cast("bigint"),
    }
    return records.select(*[c.alias(n) for n, c in cols.items()])


def run_starts(bronze: DataFrame, out: str = "run_start") -> DataFrame:
    """Per run: the earliest parsed ``ingested_at_utc`` (null when none parses).

    A run's rows share one ingest text, or a few when rows landed late, so the
    rows are first reduced to distinct ``(run_id, text)`` pairs, which Spark
    combines map-side, and only those pairs are parsed: the parse cost follows
    the number of runs, not rows, and a run holding most rows is no hot spot."""
    texts = bronze.select("run_id", "ingested_at_utc").distinct()
    return texts.groupBy("run_id").agg(F.min(parse_utc_timestamp("ingested_at_utc")).alias(out))
