"""Streams over landed bronze rows: current silver and its gold counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.contract import BREWERIES, DatasetContract
from brewlake.plans.merge import CurrentSilverStore
from brewlake.sources.tables import BRONZE
from brewlake.streaming.state import batch_tag

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("brewery_type", T.StringType()), T.StructField("country", T.StringType()),
        T.StructField("state_province", T.StringType()), T.StructField("brewery_count", T.LongType()),
    ]
)


def current_counts(current: DataFrame, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Entities per (type, country, state) of the current table."""
    dims = list(contract.dimensions)
    return current.groupBy(*dims).agg(F.count(contract.key).cast("bigint").alias(contract.count_column))


def read_bronze_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None, source_options: dict | None = None) -> DataFrame:
    reader = spark.readStream.schema(BRONZE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader = reader.options(**(source_options or {}))
    return reader.parquet(source)


def stream_bronze_to_silver(
    spark: SparkSession, source: str, store_root: str, checkpoint: str, with_counts: bool = False,
    max_files_per_trigger: int | None = None, source_options: dict | None = None, contract: DatasetContract = BREWERIES,
) -> CurrentSilverStore:
    """Merge bronze files arriving under ``source`` into the current silver store
    until no new files are left (``availableNow``); returns the store.

    With ``with_counts``, each merge also stores the gold counts of the new
    current table, from the changes it made."""
    store = CurrentSilverStore(spark, store_root, contract)

    def fold(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, [batch_tag(checkpoint, batch_id)], with_counts)

    query = (
        read_bronze_stream(spark, source, max_files_per_trigger, source_options)
        .writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def stored_counts(store: CurrentSilverStore) -> DataFrame:
    counts = store.counts()
    return store.spark.createDataFrame([], COUNTS_SCHEMA) if counts is None else counts
