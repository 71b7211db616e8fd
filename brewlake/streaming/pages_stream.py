"""Stream over API page responses: delivered records once a run is settled.

Pages of a run may arrive in any order, and a failed page's retry may arrive
later.  A run is *settled* when every page up to its closing page (or up to
``max_pages``) has arrived and the closing page cannot change any more: it
came back empty, or it failed on its last allowed attempt.  Only settled,
complete runs emit records, so a run that later turns out failed or empty never
shows any.  Each batch recomputes only the runs it touched, from all stored
pages of those runs, and replaces those runs' records.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.functions.json import canonical_json, record_key
from brewlake.plans.keyed import read_keyed, replace_keys
from brewlake.sources.paged import delivered_records, page_outcomes, page_fetch_stats
from brewlake.sources.tables import SOURCE_PAGES
from brewlake.streaming.state import batch_tag

RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("page", T.IntegerType()), T.StructField("position", T.LongType()),
        T.StructField("seq", T.LongType()), T.StructField("record", T.StringType()),
        T.StructField("record_id", T.StringType()), T.StructField("run_id", T.StringType()),
    ]
)


def settled_runs(pages: DataFrame, max_attempts: int = 2) -> DataFrame:
    """Runs whose serial outcome can no longer change."""
    last_attempt = pages.where(F.col("source_type") == "api").groupBy("run_id", "page").agg(
        F.max("attempt").alias("last_attempt")
    )
    out = page_outcomes(pages).join(last_attempt, ["run_id", "page"])
    end = F.coalesce(F.col("closing_page"), F.col("run_max_pages"))
    closing_final = F.col("closing_page").isNull() | F.col("ok") | (F.col("last_attempt") >= max_attempts)
    agg = out.groupBy("run_id").agg(
        F.count_if(F.col("page") <= end).alias("_present"),
        F.first(end).alias("_end"),
        F.coalesce(F.min(F.when(F.col("page") == F.coalesce(F.col("closing_page"), F.lit(-1)), closing_final)), F.lit(True)).alias("_final"),
    )
    return agg.where((F.col("_present") == F.col("_end")) & F.col("_final")).select("run_id")


class PageIngestState:
    def __init__(self, spark: SparkSession, root: str, max_attempts: int = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        self.max_attempts = max_attempts

    @property
    def pages_path(self) -> str:
        return f"{self.root}/pages"

    @property
    def records_path(self) -> str:
        return f"{self.root}/records"

    def fold(self, batch: DataFrame, tag: str) -> None:
        # Each batch's rows land in their own folder: a replayed batch overwrites it.
        folder = hashlib.sha256(tag.encode()).hexdigest()
        batch.write.mode("overwrite").parquet(f"{self.pages_path}/batch={folder}")
        touched = batch.where(F.col("source_type") == "api").select("run_id").distinct()
        stored = self.spark.read.schema(SOURCE_PAGES).parquet(self.pages_path)
        # Only the touched runs' pages are compared for repeats.
        pages = stored.join(touched, "run_id", "left_semi").dropDuplicates(["request_id"])
        done = settled_runs(pages, self.max_attempts)
        complete = page_fetch_stats(pages).where(F.col("outcome") == "complete").select("run_id")
        emit = done.join(complete, "run_id", "left_semi")
        recs = delivered_records(pages).join(emit, "run_id", "left_semi").select(
            "page", "position", "seq", canonical_json("element").alias("record"),
            record_key("element").alias("record_id"), "run_id",
        )
        # All touched runs are replaced: one that failed after all loses its records.
        replace_keys(recs, self.records_path, "run_id", RECORDS_SCHEMA, keys=touched)

    def records(self) -> DataFrame:
        df = read_keyed(self.spark, self.records_path, "run_id", RECORDS_SCHEMA)
        if df is None:
            df = self.spark.createDataFrame([], RECORDS_SCHEMA)
        return df.select("run_id", "page", "position", "seq", "record", "record_id")


def stream_page_ingest(
    spark: SparkSession, source: str, state_root: str, checkpoint: str, max_files_per_trigger: int | None = None, source_options: dict | None = None,
    max_attempts: int = 2,
) -> PageIngestState:
    """Turn page-log files arriving under ``source`` into delivered records."""
    state = PageIngestState(spark, state_root, max_attempts)
    reader = spark.readStream.schema(SOURCE_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader = reader.options(**(source_options or {}))
    query = (
        reader.parquet(source).writeStream.foreachBatch(lambda batch, batch_id: state.fold(batch, batch_tag(checkpoint, batch_id)))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return state
