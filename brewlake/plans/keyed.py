"""Stored tables in which the rows of single keys are replaced at once.

Each write is a folder of its own, ``batch=<id>``. Which batch holds a key's rows is
listed in a small table beside them, ``_owners``, to which a write appends one file
after its rows are complete. So readers see a key's old rows or its new ones, never a
mix, a write that stopped half-way is never seen, and other keys stay as they are.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def try_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path`` read with ``schema``, or None when the
    path does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def _owners_schema(key: str) -> T.StructType:
    return T.StructType().add(key, "string").add("batch", "string").add("whole", "boolean")


def replace_keys(
    rows: DataFrame, path: str, key: str, schema: T.StructType, *, keys: DataFrame | None = None,
    partition_by: tuple[str, ...] = (), whole: bool = False,
) -> DataFrame:
    """Store ``rows`` in place of all stored rows with the same ``key``, or of the
    ``whole`` table, and return them as stored.  ``keys`` names the replaced keys
    where some of them have no rows any more."""
    spark = rows.sparkSession
    # Later batches sort behind earlier ones.
    batch = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
    writer.parquet(f"{path}/batch={batch}")
    stored = spark.read.schema(schema).parquet(f"{path}/batch={batch}").select(*schema.names)  # partition columns come last
    owned = (stored if keys is None else keys).select(F.col(key).cast("string")).distinct()
    owners = owned.select(key, F.lit(batch).alias("batch"), F.lit(False).alias("whole"))
    if whole:
        owners = owners.unionAll(spark.range(1).select(F.lit(None).cast("string"), F.lit(batch), F.lit(True)))
    owners.coalesce(1).write.mode("append").parquet(f"{path}/_owners")
    return stored


def read_keyed(spark: SparkSession, path: str, key: str, schema: T.StructType) -> DataFrame | None:
    """The current rows of a table, or None when there is none at ``path``.  A plain
    Parquet folder is read as it is."""
    owners = try_read(spark, f"{path}/_owners", _owners_schema(key))
    if owners is None:
        return try_read(spark, path, schema)
    since = owners.agg(F.coalesce(F.max(F.when(F.col("whole"), F.col("batch"))), F.lit("")).alias("since"))
    newest = owners.where("not whole").groupBy(F.col(key).alias("_key")).agg(F.max("batch").alias("_batch"))
    newest = newest.crossJoin(F.broadcast(since)).where(F.col("_batch") >= F.col("since"))  # one row
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.StringType())])).parquet(path)
    mine = F.col(key).cast("string").eqNullSafe(F.col("_key")) & (F.col("batch") == F.col("_batch"))
    return rows.join(newest, mine, "left_semi").select(*[f.name for f in schema.fields])
