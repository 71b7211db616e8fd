"""Timestamp parsing and formatting for the ISO text times of the ops tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text: date, 'T' or a space, time, optional 1-6 fraction digits,
# optional 'Z' or '+HH:MM' / '-HH:MM'.  Text without a zone is UTC.
ISO_TEXT_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(text) -> Column:
    """Parse ISO-8601 text into a timestamp instant; any other text gives null."""
    c = _col(text)
    zone = F.regexp_extract(c, ISO_TEXT_PATTERN, 3)
    body = F.regexp_replace(c, ISO_TEXT_PATTERN, "$1T$2")
    normal = F.concat(body, F.when(zone == "", F.lit("Z")).otherwise(zone))
    return F.when(c.rlike(ISO_TEXT_PATTERN), normal.try_cast("timestamp"))



def utc_text(ts, pattern: str) -> Column:
    """Format a timestamp instant as UTC wall-clock text, whatever the session
    time zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), pattern)


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp instant."""
    return F.to_date(utc_text(ts, "yyyy-MM-dd"))


def to_utc(moment: datetime) -> datetime:
    """A run-context time as an aware UTC datetime (naive values are UTC)."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def iso_utc_text(moment: datetime) -> str:
    """ISO-8601 text with six fraction digits and ``+00:00``."""
    return to_utc(moment).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal for one run-context instant."""
    return F.lit(iso_utc_text(moment)).cast("timestamp")
