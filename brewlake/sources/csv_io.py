"""CSV exports of the ops and gold tables.

Files have a header row; fields holding commas, quotes or line breaks are
enclosed in double quotes with inner quotes doubled (RFC 4180), and null is an
empty field.  Spark's CSV default escapes quotes with a backslash, which
splits JSON text such as a check message, so both sides set ``escape='"'``.
Columns are matched by header name, so column order in the file is free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.functions.time import parse_utc_timestamp

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true", "nullValue": "", "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with RFC 4180 quoting; times as ISO-8601 text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
        cols.append(c.cast("string").alias(f.name) if not isinstance(f.dataType, T.StringType) else c)
    out = df.select(*cols)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(quoteAll="false", **CSV_OPTIONS).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, time_columns=()) -> DataFrame:
    """Read CSV by header name into ``schema``: text stays text (empty is
    null), numbers are cast, ``time_columns`` are parsed as ISO-8601 text."""
    raw = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").csv(path)
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`") if f.name in present else F.lit(None).cast("string")
        if f.name in time_columns:
            c = parse_utc_timestamp(c)
        elif not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


QUALITY_CSV_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()), T.StructField("check_name", T.StringType()),
        T.StructField("status", T.StringType()), T.StructField("metric_name", T.StringType()),
        T.StructField("metric_value", T.LongType()), T.StructField("run_id", T.StringType()),
        T.StructField("message", T.StringType()), T.StructField("checked_at_utc", T.TimestampType()),
    ]
)


def scan_csv_ops(spark: SparkSession, path: str) -> DataFrame:
    """Check rows exported as CSV, back as typed rows."""
    return read_csv_typed(spark, path, QUALITY_CSV_SCHEMA, time_columns=("checked_at_utc",))
