"""Current silver: one row per entity key, the latest version winning.

Versions order by ``(run start, run_id, source_ref, ingest_seq,
raw_payload)``, where a run's start is its earliest parsed ingest time (a run
with none sorts last, i.e. greatest).  Because the winner is a ``max``, merging
batches in any order or all at once gives the same table.

The store keeps three tables under its root; ``run_starts`` and ``current`` are
written as new numbered version folders and published by appending to a
progress log only after every write succeeded:

* ``versions``: the best version per (key, run_id) of each merge.  Run
  starts may still move while late rows arrive (in a stream, in any order), so
  the best version of every run is kept, not only the overall winner;
* ``run_starts``: the earliest parsed ingest time per run;
* ``current``: the typed current table (the query result) with each winner's
  ordering key, in buckets by key.  A merge writes the buckets of its keys anew;
  the others stay in the files of earlier merges.

The progress log records which batches each version contains, so a merge that
stopped half-way is redone on restart.  A landing date is known by a digest of its
rows: it is skipped while it is unchanged, and merged again when rows were added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.contract import BREWERIES, DatasetContract
from brewlake.functions.json import with_json_object
from brewlake.operators.bronze import run_starts as bronze_run_starts
from brewlake.operators.silver import has_key, type_survivors, typed_fields, with_payload_key
from brewlake.plans.keyed import try_read
from brewlake.sources.tables import BRONZE

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("_key", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("source_ref", T.StringType()),
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("raw_payload", T.StringType()),
        T.StructField("landing_date", T.StringType()),
    ]
)
START_SCHEMA = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("run_start", T.TimestampType())])
BUCKET_SCHEMA = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("written", T.LongType())])
PROGRESS_SCHEMA = T.StructType([T.StructField("batch", T.StringType()), T.StructField("version", T.LongType())])


def run_versions(bronze: DataFrame, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Best version per (non-empty key, run_id), combined map-side.  Keyless
    groups are dropped by an aggregate of the group, so the payload is parsed
    once (a filter on the parsed key would be pushed below the parse)."""
    rows = with_payload_key(bronze, contract)
    order = F.struct("source_ref", "ingest_seq", "raw_payload", "landing_date")
    agg = rows.groupBy("_key", "run_id").agg(F.max(order).alias("_v"), F.max(has_key(F.col("_key"))).alias("_keyed"))
    return agg.where("_keyed").select("_key", "run_id", "_v.*")


def run_starts(bronze: DataFrame) -> DataFrame:
    return bronze_run_starts(bronze, "run_start")


def current_from(versions: DataFrame, starts: DataFrame, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Typed current rows: per key, the greatest version across runs."""
    j = versions.join(starts, "run_id", "left")
    order = F.struct(
        F.col("run_start").isNull().alias("no_start"), "run_start", "run_id", "source_ref", "ingest_seq",
        "raw_payload", "landing_date",
    )
    best = j.groupBy("_key").agg(F.max(order).alias("_v")).select("_v.*")
    return type_survivors(best, contract)


def current_silver(bronze: DataFrame, contract: DatasetContract = BREWERIES) -> DataFrame:
    """The current table computed from all of ``bronze`` at once."""
    return current_from(run_versions(bronze, contract), run_starts(bronze), contract)


def _winner(run_start: str = "run_start") -> Column:
    """The ordering key of a version; the greatest wins."""
    return F.struct(
        F.col(run_start).isNull().alias("no_start"), F.col(run_start).alias("run_start"), F.col("run_id").alias("run_id"),
        F.col("source_ref").alias("source_ref"), F.col("ingest_seq").alias("ingest_seq"),
        F.col("raw_payload").alias("raw_payload"), F.col("landing_date").alias("landing_date"),
    )


def _typed_winners(versions: DataFrame, starts: DataFrame, contract: DatasetContract) -> DataFrame:
    """Per key, the winning version among ``versions`` (joined with run
    starts), as ``_key``, ``_w`` (its ordering key) and the typed silver row."""
    best = versions.join(starts, "run_id", "left").groupBy("_key").agg(F.max(_winner()).alias("_w"))
    rows = best.select("_key", "_w", *[F.col(f"_w.{c}").alias(c) for c in ("raw_payload", "landing_date", "run_id")])
    parsed = with_json_object(rows, "raw_payload", "_obj")
    return parsed.select("_key", "_w", *typed_fields(F.col("_obj"), contract), "landing_date", "run_id")


class CurrentSilverStore:
    """A stored current-silver table merged batch by batch.

    * ``versions/v=N``: the best version per key and run of merge ``N``'s rows.
      Readers take the per-key maximum, so a (key, run) found in several
      merges is harmless, and no merge rewrites what others stored.
    * ``run_starts/v=N``: one row per run.
    * ``current/v=N/bucket=B``: the typed current rows of a bucket of keys with each
      winner's ordering key, and ``buckets/v=N``: which merge wrote each bucket of
      version ``N``.  When no run's start moved, a bucket's new rows are the per-key
      maximum of its previous ones and the batch's versions, so a merge costs the
      buckets it touches.  A run start that moved (a late row arriving after later
      ones) reorders stored versions, so all buckets are then recomputed from all versions.
    * ``counts/v=N``: entities per dimension group, where merges ask for them: the
      previous counts, less the touched buckets' old rows, plus their new ones.

    ``buckets`` must stay the same for a store; a bucket should fill a file or a few.
    """

    def __init__(self, spark: SparkSession, root: str, contract: DatasetContract = BREWERIES, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.contract = contract
        self.buckets = buckets

    def _path(self, table: str, version: int | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if version is None else f"{base}/v={version}"

    def progress(self) -> DataFrame | None:
        return try_read(self.spark, self._path("progress"), PROGRESS_SCHEMA)

    def latest_version(self) -> int | None:
        prog = self.progress()
        if prog is None:
            return None
        return prog.agg(F.max("version")).first()[0]

    def merged_batches(self) -> DataFrame:
        prog = self.progress()
        if prog is None:
            return self.spark.createDataFrame([], PROGRESS_SCHEMA).select("batch")
        return prog.select("batch").distinct()

    def _places(self, version: int) -> dict[int, int]:
        """The merge that wrote each bucket of a version; at most ``buckets`` entries."""
        rows = self.spark.read.schema(BUCKET_SCHEMA).parquet(self._path("buckets", version)).collect()
        return {r.bucket: r.written for r in rows}

    def _current_rows(self, version: int, buckets: list[int] | None = None) -> DataFrame | None:
        """Stored rows of a version, of all its buckets or the given ones; None without any."""
        places = self._places(version)
        paths = [f"{self._path('current', v)}/bucket={b}" for b, v in places.items() if buckets is None or b in buckets]
        return self.spark.read.parquet(*paths) if paths else None

    def _write_current(self, current: DataFrame, version: int, places: dict[int, int]) -> None:
        """Write the buckets present in ``current``; ``places`` says where all others are."""
        path = self._path("current", version)
        bucketed = current.withColumn("bucket", self._bucket())
        bucketed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        stored = self.spark.read.schema(bucketed.schema).parquet(path)
        written = {r.bucket: version for r in stored.select("bucket").distinct().collect()}
        rows = self.spark.createDataFrame(list((places | written).items()), BUCKET_SCHEMA)
        rows.coalesce(1).write.mode("overwrite").parquet(self._path("buckets", version))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("_key"), F.lit(self.buckets)).cast("int")

    def counts(self) -> DataFrame | None:
        """Entities per dimension group of the latest version; None if no merge counted them."""
        v = self.latest_version()
        return None if v is None else try_read(self.spark, self._path("counts", v), self._counts_schema())

    def _counts_schema(self) -> T.StructType:
        return T.StructType([f for f in self.contract.gold_schema().fields if f.name in (*self.contract.dimensions, self.contract.count_column)])

    def _count(self, previous: DataFrame | None, old: DataFrame | None, version: int, touched: list[int] | None) -> None:
        dims, name = list(self.contract.dimensions), self.contract.count_column
        changes = [(self._current_rows(version, touched), 1), (old, -1 if previous is not None else 0)]
        parts = [rows.select(*dims, F.lit(sign).cast("long").alias(name)) for rows, sign in changes if rows is not None and sign]
        parts += [] if previous is None else [previous.select(*dims, name)]
        total = reduce(DataFrame.unionAll, parts, self.spark.createDataFrame([], self._counts_schema()).select(*dims, name))
        counts = total.groupBy(*dims).agg(F.sum(name).alias(name)).where(F.col(name) != 0)
        counts.write.mode("overwrite").parquet(self._path("counts", version))

    def current(self) -> DataFrame:
        v = self.latest_version()
        cols = [f.name for f in self.contract.silver_schema().fields]
        rows = None if v is None else self._current_rows(v)
        if rows is None:
            return self.spark.createDataFrame([], self.contract.silver_schema())
        return rows.select(*cols)

    def merge(self, bronze: DataFrame, batch_ids: list[str], with_counts: bool = False) -> int | None:
        """Merge ``bronze`` (the rows of ``batch_ids``) into the store and
        publish a new version, with :meth:`counts` if asked for; returns it (None
        when all were merged before).
        Merging the same rows again changes nothing, so a merge interrupted
        before it was published is simply redone."""
        done = {r[0] for r in self.merged_batches().where(F.col("batch").isin(*batch_ids)).collect()}
        pending = [b for b in batch_ids if b not in done]
        if not pending:
            return None
        prev = self.latest_version()
        new = (prev or 0) + 1

        # Run starts: a small table, one row per run.
        starts = run_starts(bronze)
        old_starts = None if prev is None else self.spark.read.schema(START_SCHEMA).parquet(self._path("run_starts", prev))
        if old_starts is not None:
            starts = starts.unionByName(old_starts).groupBy("run_id").agg(F.min("run_start").alias("run_start"))
        starts.write.mode("overwrite").parquet(self._path("run_starts", new))
        starts = self.spark.read.schema(START_SCHEMA).parquet(self._path("run_starts", new))
        moved = False
        if old_starts is not None:
            o = old_starts.alias("o")
            n = starts.alias("n")
            moved = (
                o.join(n, "run_id").where(~F.col("o.run_start").eqNullSafe(F.col("n.run_start"))).limit(1).count() > 0
            )

        # The batch's own versions go to a folder of their own, so that a merge
        # that stops half-way leaves earlier history as it was.
        run_versions(bronze, self.contract).write.mode("overwrite").parquet(self._path("versions", new))
        batch_versions = self.spark.read.schema(VERSION_SCHEMA).parquet(self._path("versions", new))

        touched = old = None
        if prev is None or moved:
            stored = self.spark.read.schema(VERSION_SCHEMA).parquet(self._path("versions")).where(F.col("v") <= new)
            current = _typed_winners(stored.drop("v"), starts, self.contract)
        else:
            touched = [r[0] for r in batch_versions.select(self._bucket()).distinct().collect()]
            current = _typed_winners(batch_versions, starts, self.contract)
            old = self._current_rows(prev, touched)
            if old is not None:
                row = F.struct("_w", F.struct(*[c for c in current.columns if c not in ("_key", "_w")]).alias("_t"))
                both = current.unionByName(old.select(*current.columns))
                current = both.groupBy("_key").agg(F.max(row).alias("_m")).select("_key", "_m._w", "_m._t.*")
        self._write_current(current, new, {} if touched is None else self._places(prev))
        if with_counts:
            previous = None if touched is None else self.counts()
            self._count(previous, old, new, touched if previous is not None else None)
        log = self.spark.createDataFrame([(b, new) for b in pending], PROGRESS_SCHEMA)
        log.write.mode("append").parquet(self._path("progress"))
        return new


def upsert_landing_dates(
    spark: SparkSession, bronze: DataFrame, store_root: str, landing_dates=None, dates_per_merge: int | None = None,
    contract: DatasetContract = BREWERIES,
) -> DataFrame:
    """Merge stored bronze into the current table one group of landing dates at
    a time (all pending dates in one merge by default), skipping dates whose rows
    were all merged before, and return the current table."""
    store = CurrentSilverStore(spark, store_root, contract)
    if landing_dates is not None:
        bronze = bronze.where(F.col("landing_date").isin(*landing_dates))
    digest = F.sum(F.xxhash64(*[f.name for f in BRONZE.fields]).cast("decimal(38,0)"))
    found = bronze.groupBy("landing_date").agg(F.concat_ws(
        "/", F.concat(F.lit("date="), "landing_date"), F.count(F.lit(1)), digest).alias("batch"))
    pending = found.join(store.merged_batches(), "batch", "left_anti").orderBy("landing_date").collect()
    if landing_dates is not None:
        pending.sort(key=lambda r: landing_dates.index(r.landing_date))
    step = dates_per_merge or max(len(pending), 1)
    for i in range(0, len(pending), step):
        group = pending[i : i + step]
        store.merge(bronze.where(F.col("landing_date").isin(*[r.landing_date for r in group])), [r.batch for r in group])
    return store.current()
