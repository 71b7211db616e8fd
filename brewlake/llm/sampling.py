"""Held-out folds and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_FINE = 1 << 30


def fold(key: str | Column, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its key as text; null for a null key."""
    return F.crc32((F.col(key) if isinstance(key, str) else key).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` of the rows, chosen by a hash of ``key``; all if fewer."""
    total = rows.select(key).count()
    if total <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(_FINE)) < int(limit / total * _FINE))


def sample_of_each(rows: DataFrame, key: str, kind: str, limit: int) -> DataFrame:
    """About ``limit`` of the rows of each value of ``kind``, chosen by a hash of
    ``key``; all rows of a value that has fewer. Rows without a value are left out."""
    sizes = rows.groupBy(kind).agg(F.count(F.lit(1)).alias("n_of_kind"))
    place = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(_FINE)) / _FINE
    return rows.join(F.broadcast(sizes), kind).where(place * F.col("n_of_kind") < limit).drop("n_of_kind")
