"""Distributed ranks that never put a whole table, or a hot key, in one task.

``rank()`` over an unpartitioned window moves every row into a single task.
Instead, rows are first reduced to one row per distinct order key with its
row count (a grouped count, combined map-side, so a key holding a third of all
rows costs one row per task).  The distinct keys are range-partitioned, which
samples the key distribution and balances the ranges; running sums inside each
range plus offsets from a table with one row per range give every key's
position, which is joined back to the rows.

``position`` equals SQL ``rank()``: 1 plus the number of rows strictly before,
so rows equal on every order key share a position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.session import checkpoint_root


def rank_rows(df: DataFrame, keys: list[Column], descending: list[bool]) -> DataFrame:
    """Add ``position`` ranking ``df`` by ``keys`` (each ascending or descending,
    nulls last)."""
    names = [f"_rk{i}" for i in range(len(keys))]
    tagged = df.select("*", *[k.alias(n) for k, n in zip(keys, names)])
    order = [F.col(n).desc_nulls_last() if d else F.col(n).asc_nulls_last() for n, d in zip(names, descending)]
    distinct = tagged.groupBy(*names).agg(F.count(F.lit(1)).alias("_rows"))
    # Stored once: the ranges come from a sample, and two samples could cut differently.
    checkpoint_root(df.sparkSession)
    ranged = distinct.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_rows").over(inside), F.lit(0)))
    totals = local.groupBy("_range").agg(F.sum("_rows").alias("_total"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    positions = local.join(F.broadcast(offsets), "_range").select(
        *names, (F.col("_offset") + F.col("_before") + 1).cast("bigint").alias("position")
    )
    cond = None
    for n in names:
        c = tagged[n].eqNullSafe(positions[n])
        cond = c if cond is None else cond & c
    out = tagged.join(positions, cond)
    for n in names:
        out = out.drop(tagged[n]).drop(positions[n])
    return out


def rank_by_time_desc(df: DataFrame, ts: str) -> DataFrame:
    """``position``: 1 plus the number of rows with a strictly later ``ts``;
    rows with a null ``ts`` come after all others and share one position."""
    return rank_rows(df, [F.col(ts)], [True])


def rank_by_group_keys(df: DataFrame, keys: list[Column]) -> DataFrame:
    """``position`` for an ascending order on ``keys``, nulls last."""
    return rank_rows(df, keys, [False] * len(keys))
