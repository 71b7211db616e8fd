"""Number rows in sorted order without bringing a table, or a common value, into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def numbered(rows: DataFrame, by: list[Column], path: str, *, within: list[str]) -> DataFrame:
    """Add ``at``, the place from 0 among the rows with the same values ``within``, and
    ``total``, their number. ``by`` sorts by these columns first; they hold no nulls.

    The sorted rows are stored under ``path``, which must be new.
    """
    rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path).withColumn("range", F.shiftright("at", 33))
    # One row for each value and range gives the range its place among the rows of the value.
    counts = stored.groupBy("range", *within).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy(*within)
    places = counts.select("range", *within, (F.sum("n").over(whole.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"),
                           F.sum("n").over(whole).alias("total"))
    return stored.join(places, ["range", *within]).withColumn("at", F.col("at") + F.col("shift")).drop("range", "shift")
