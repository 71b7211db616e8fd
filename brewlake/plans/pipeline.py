"""The medallion run: bronze -> silver -> gold -> checks -> event -> gate.

One call processes a whole batch of runs (one sample-file run, or every API
fetch run at once): silver, gold and the checks are computed per ``run_id``
inside single grouped aggregates, so many runs cost one set of Spark jobs, not
one per run.  The order of writes follows the gate: bronze first, then silver
and gold (skipped for blocked runs), then check rows, and the run event last,
so a stored event marks a finished run.  Writes replace only the batch's runs, so
other runs stay, and rerunning a run id stores the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.contract import BREWERIES, CRITICAL_CHECKS, DatasetContract
from brewlake.functions.time import timestamp_literal
from brewlake.operators.bronze import bronze_envelope
from brewlake.operators.gold import gold_counts
from brewlake.operators.quality import per_run_key_stats, quality_rows
from brewlake.operators.silver import silver_table
from brewlake.plans import storage
from brewlake.plans.keyed import try_read
from brewlake.plans.storage import Layout
from brewlake.session import checkpoint_root
from brewlake.sources.json_array import rejected_bodies, sample_batch
from brewlake.sources.paged import delivered_records, page_outcomes, run_outcomes, source_fallback
from brewlake.sources.rest import append_page_log, fetch_pages, fetch_requests, get_page, read_page_log
from brewlake.sources.tables import PROVENANCE, SOURCE_PAGES

GATE_MODES = ("report", "raise", "block")
OK_DETAILS = "Run finished and all layers were written."
FAIL_DETAILS = "Critical data checks failed for this run."


class QualityGateError(RuntimeError):
    """Raised when critical checks fail and the gate mode is 'raise' or 'block'."""


class EmptyBatchError(ValueError):
    """Raised before any write when a run has no source records."""


@dataclass(frozen=True)
class RunSettings:
    """Run context shared by every run of a batch."""

    clock: datetime
    stage: str = "local_pyspark_pipeline"
    gate_mode: str = "report"
    ok_details: str = OK_DETAILS
    fail_details: str = FAIL_DETAILS

    def __post_init__(self):
        if self.gate_mode not in GATE_MODES:
            raise ValueError(f"unknown gate mode {self.gate_mode!r}; expected one of {', '.join(GATE_MODES)}")


def critical_failures_per_run(stats: DataFrame, contract: DatasetContract) -> DataFrame:
    """Per run: failed critical checks (missing required cells, repeated keys)."""
    gaps = [F.col(f"_gap_{n}") for n in contract.required_fields]
    missing = sum(gaps[1:], gaps[0])
    fails = (missing > 0).cast("int") + (F.col("repeated_keys") > 0).cast("int")
    return stats.select("run_id", fails.cast("bigint").alias("critical_failures"))


def run_batch(
    spark: SparkSession,
    bronze: DataFrame,
    runs: DataFrame,
    layout: Layout,
    settings: RunSettings,
    provenance: DataFrame | None = None,
    contract: DatasetContract = BREWERIES,
) -> DataFrame:
    """Land ``bronze`` (one or many runs) and build every layer for its runs.

    ``runs`` names the batch's runs and their ``landing_date``.
    ``provenance`` has ``run_id`` plus the nine provenance columns; runs
    without a row get nulls.  The batch is computed once, for its landing; all
    later steps read the stored layers.  Returns one summary row per run."""
    checkpoint_root(spark)
    storage.write_bronze(bronze, layout.bronze, layout.bronze_format)
    # One short row per calendar day: small enough to broadcast at any scale,
    # so that only these dates' folders are read.
    dates = runs.select("landing_date").distinct()
    stored = (
        storage.read_bronze(spark, layout.bronze, layout.bronze_format)
        .join(F.broadcast(dates), "landing_date", "left_semi")
        .join(runs, "run_id", "left_semi")
    )

    stats = per_run_key_stats(stored, contract).persist(StorageLevel.MEMORY_AND_DISK)
    critical = critical_failures_per_run(stats, contract)
    # One-row verdict: runs in the batch, failing runs, distinct failing checks.
    gaps = [F.col(f"_gap_{n}") for n in contract.required_fields]
    names = F.array(
        F.when(sum(gaps[1:], gaps[0]) > 0, F.lit(CRITICAL_CHECKS[0])),
        F.when(F.col("repeated_keys") > 0, F.lit(CRITICAL_CHECKS[1])),
    )
    row = stats.select(F.array_compact(names).alias("names")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.size("names") > 0).alias("failing_runs"),
        *[F.max(F.array_contains("names", c)).alias(c) for c in CRITICAL_CHECKS],
    ).first()
    verdict = {"runs": row["runs"], "failing_runs": row["failing_runs"],
               "names": sorted(c for c in CRITICAL_CHECKS if row[c])}
    if verdict["runs"] == 0:
        stats.unpersist()
        raise EmptyBatchError("the batch has no records; nothing was written")
    failing_runs, failing_names = verdict["failing_runs"], verdict["names"] or []

    silver = silver_table(stored, contract)
    gold = gold_counts(silver, settings.clock, contract)
    if settings.gate_mode == "block" and failing_runs > 0:
        if verdict["runs"] > failing_runs:
            passing = critical.where(F.col("critical_failures") == 0).select("run_id")
            published = storage.write_silver(silver.join(passing, "run_id", "left_semi"), layout.silver, contract)
            storage.write_gold(gold_counts(published, settings.clock, contract), layout.gold, contract)
    else:
        silver = storage.write_silver(silver, layout.silver, contract)
        gold = storage.write_gold(gold_counts(silver, settings.clock, contract), layout.gold, contract)

    checks = quality_rows(stats, gold, settings.clock, contract)
    storage.write_ops(checks, layout.quality)

    per_run = (
        stats.select("run_id", F.col("bronze_rows").cast("bigint").alias("records_in"))
        .join(silver.groupBy("run_id").agg(F.count(F.lit(1)).alias("records_out")), "run_id", "left")
        .join(gold.groupBy("run_id").agg(F.sum(contract.count_column).alias("gold_total")), "run_id", "left")
        .join(critical, "run_id")
    )
    if provenance is None:
        prov_cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in PROVENANCE.fields]
        with_prov = per_run.select("*", *prov_cols)
    else:
        with_prov = per_run.join(provenance.select("run_id", *[f.name for f in PROVENANCE.fields]), "run_id", "left")
    failed = F.col("critical_failures") > 0
    events = with_prov.select(
        F.lit("ops").alias("layer"),
        F.lit(settings.stage).alias("stage"),
        F.when(failed, F.lit("failed")).otherwise(F.lit("success")).alias("status"),
        "run_id",
        "records_in",
        F.coalesce(F.col("records_out"), F.lit(0)).cast("bigint").alias("records_out"),
        F.lit(3).cast("bigint").alias("checks_evaluated"),
        F.coalesce(F.col("gold_total"), F.lit(0)).cast("bigint").alias("gold_total"),
        F.when(failed, F.lit(settings.fail_details)).otherwise(F.lit(settings.ok_details)).alias("details"),
        timestamp_literal(settings.clock).alias("event_timestamp_utc"),
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in PROVENANCE.fields],
    )
    # One row per run: keep it for the write and the summary.
    events = events.persist(StorageLevel.MEMORY_AND_DISK)
    storage.write_ops(events, layout.events)

    gold_rows = gold.groupBy("run_id").agg(F.count(F.lit(1)).cast("bigint").alias("gold_rows"))
    summary = events.join(gold_rows, "run_id", "left").join(critical, "run_id", "left").select(
        "run_id",
        F.col("records_in").alias("source_rows"),
        F.col("records_out").alias("silver_rows"),
        F.coalesce(F.col("gold_rows"), F.lit(0)).cast("bigint").alias("gold_rows"),
        F.col("gold_total"),
        F.col("critical_failures"),
        F.when(F.col("critical_failures") > 0, F.lit("fail")).otherwise(F.lit("pass")).alias("gate_status"),
        "source_type",
    )
    summary = summary.checkpoint()
    for cached in (stats, events):
        cached.unpersist()
    if failing_runs and settings.gate_mode in ("raise", "block"):
        raise QualityGateError("Critical quality checks failed: " + ", ".join(failing_names))
    return summary


def _file_provenance(spark: SparkSession, pages: DataFrame, run_id: str) -> DataFrame:
    n = sample_batch(pages).agg(F.count(F.lit(1)).cast("bigint").alias("records_fetched"))
    return n.select(
        F.lit(run_id).alias("run_id"),
        F.lit("sample").alias("requested_source_mode"),
        F.lit("sample").alias("source_type"),
        F.lit(False).alias("fallback_used"),
        F.lit("").alias("fallback_reason"),
        F.lit(None).cast("string").alias("source_api_base_url"),
        F.lit(None).cast("string").alias("sample_file"),
        F.lit(0).cast("bigint").alias("pages_requested"),
        F.lit(0).cast("bigint").alias("pages_with_data"),
        "records_fetched",
    )


def land_bronze(
    spark: SparkSession, pages: DataFrame, layout: Layout, landing_date: str, run_id: str, ingested_at: datetime
) -> DataFrame:
    """Land the sample-file batch as bronze for one landing date, replacing only
    that date; file bodies that are not JSON arrays are listed as rejected."""
    files = pages.where(F.col("source_type") == "file")
    bronze = bronze_envelope(sample_batch(files), landing_date, run_id, ingested_at)
    storage.write_bronze(bronze, layout.bronze, layout.bronze_format, landing_date)
    list_rejected(files, layout, landing_date)
    return storage.read_bronze(spark, layout.bronze, layout.bronze_format).where(F.col("landing_date") == landing_date)


def list_rejected(files: DataFrame, layout: Layout, landing_date: str) -> None:
    """Record the sample files whose body is not one JSON array, per landing date."""
    rejected = rejected_bodies(files).select(
        "request_id", "source_ref", F.length("body").alias("body_length"), F.lit(landing_date).alias("landing_date")
    )
    (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("landing_date").parquet(layout.rejected))


def run_from_file(
    spark: SparkSession,
    pages: DataFrame,
    layout: Layout,
    run_id: str,
    landing_date: str,
    settings: RunSettings,
    contract: DatasetContract = BREWERIES,
) -> DataFrame:
    """The whole flow for the sample-file batch as run ``run_id``.  An empty
    batch fails before anything is written."""
    files = pages.where(F.col("source_type") == "file")
    batch = sample_batch(files)
    if batch.limit(1).count() == 0:
        raise EmptyBatchError("the sample batch has no records; nothing was written")
    bronze = bronze_envelope(batch, landing_date, run_id, settings.clock)
    list_rejected(files, layout, landing_date)
    runs = spark.range(1).select(F.lit(run_id).alias("run_id"), F.lit(landing_date).alias("landing_date"))
    return run_batch(spark, bronze, runs, layout, settings, _file_provenance(spark, files, run_id), contract)


def run_from_api(
    spark: SparkSession,
    pages: DataFrame,
    layout: Layout,
    settings: RunSettings,
    mode: str = "api",
    fallback_allowed: bool = True,
    contract: DatasetContract = BREWERIES,
    outcomes: DataFrame | None = None,
) -> DataFrame:
    """The whole flow for every API fetch run of the page log at once.

    Complete runs land the records they delivered; failed or empty runs land
    the sample batch when fallback is allowed, and write nothing otherwise: their
    count and gate columns are null.
    Landing date: the UTC date of the run's first request.  ``outcomes``: the log's
    :func:`page_outcomes`, stored, where they are at hand."""
    checkpoint_root(spark)
    # One row per page and per run: kept, so that bodies are parsed once to judge
    # the pages and once more for the records of complete runs.
    outcomes = page_outcomes(pages).checkpoint() if outcomes is None else outcomes
    decisions = source_fallback(pages, mode, fallback_allowed, outcomes).checkpoint()
    api_pages = pages.where(F.col("source_type") == "api")
    run_info = api_pages.groupBy("run_id").agg(
        F.date_format(F.to_utc_timestamp(F.min("fetched_at"), F.current_timezone()), "yyyy-MM-dd").alias("landing_date"),
        F.min("source_ref").alias("source_api_base_url"),
    )
    files = pages.where(F.col("source_type") == "file")
    # The sample file is named when the batch comes from exactly one file.
    sample_files = files.agg(
        F.when(F.count_distinct("source_ref") == 1, F.min("source_ref")).alias("sample_file")
    )

    api_runs = decisions.where(F.col("source_type") == "api").select("run_id")
    api_records = delivered_records(pages, outcomes).join(api_runs, "run_id", "left_semi").select(
        "run_id", "source_ref", F.col("seq").alias("ingest_seq"), "element"
    )
    sample_runs = decisions.where(F.col("source_type") == "sample").select("run_id")
    sample_records = sample_batch(files).crossJoin(sample_runs).select("run_id", "source_ref", "ingest_seq", "element")
    records = api_records.unionByName(sample_records).join(run_info.select("run_id", "landing_date"), "run_id")
    bronze = bronze_envelope(records, ingested_at=settings.clock)

    provenance = (
        decisions.join(run_info.select("run_id", "source_api_base_url"), "run_id", "left")
        .crossJoin(F.broadcast(sample_files))
        .select("run_id", *[f.name for f in PROVENANCE.fields])
    )
    landing = decisions.where(F.col("source_type").isNotNull() & (F.col("records_fetched") > 0)).select("run_id")
    runs = run_info.join(landing, "run_id", "left_semi").select("run_id", "landing_date").checkpoint()
    if runs.isEmpty():
        nothing = [F.lit(None).cast("bigint").alias(c) for c in ("source_rows", "silver_rows", "gold_rows", "critical_failures")]
        out = decisions.select("*", *nothing, F.lit(None).cast("string").alias("gate_status"))
    else:
        summary = run_batch(spark, bronze, runs, layout, settings, provenance, contract)
        out = decisions.drop("error").join(summary.drop("source_type"), "run_id", "left")
    return out.select(
        "run_id", "requested_source_mode", "source_type", "fallback_used", "fallback_reason", "pages_requested",
        "pages_with_data", "records_fetched", "source_rows", "silver_rows", "gold_rows", "critical_failures",
        "gate_status",
    )


def fetch_and_run(
    spark: SparkSession,
    base_url: str,
    run_id: str,
    max_pages: int,
    page_log: str,
    layout: Layout,
    settings: RunSettings,
    fallback_allowed: bool = True,
    contract: DatasetContract = BREWERIES,
    **fetch_options,
) -> DataFrame:
    """Fetch an API once, append the answers to the page log stored at ``page_log``,
    and run the whole flow for this fetch from the log.

    Sample files in the log serve as fallback.  The result is that of
    :func:`run_from_api` with ``truncated``: whether ``max_pages`` ended the fetch
    before the API's last page.  ``fetch_options`` go to
    :func:`brewlake.sources.rest.fetch_pages`."""
    append_page_log(fetch_pages(spark, base_url, run_id, max_pages=max_pages, **fetch_options), page_log)
    stored = read_page_log(spark, page_log)
    pages = stored.where((F.col("run_id") == run_id) | (F.col("source_type") == "file"))
    return run_from_log(spark, pages, layout, settings, fallback_allowed, contract)


def run_from_log(
    spark: SparkSession, pages: DataFrame, layout: Layout, settings: RunSettings, fallback_allowed: bool = True,
    contract: DatasetContract = BREWERIES,
) -> DataFrame:
    """:func:`run_from_api` over a log of live answers, where a page counts as fetched
    only if its body can be read, with ``truncated``: whether the page cap ended the run."""
    checkpoint_root(spark)
    outcomes = page_outcomes(pages, readable=True).checkpoint()
    summary = run_from_api(spark, pages, layout, settings, fallback_allowed=fallback_allowed, contract=contract, outcomes=outcomes)
    return summary.join(run_outcomes(outcomes).select("run_id", "truncated"), "run_id")


def ingest_runs(
    spark: SparkSession, requests: DataFrame, samples: DataFrame, page_log: str, layout: Layout, settings: RunSettings,
    ask=get_page, retries: int = 2, fallback_allowed: bool = True, contract: DatasetContract = BREWERIES,
) -> DataFrame:
    """Fetch many runs once and carry them through all layers.

    ``requests``: the runs' :func:`brewlake.sources.rest.page_requests`; ``samples``: the
    file rows of a page log, used where a fetch fails.  Every answer is appended to the
    log at ``page_log`` before any layer is built, and runs that the log already holds are
    not asked for again, so a stopped call can simply be repeated."""
    stored = try_read(spark, page_log, SOURCE_PAGES)
    missing = requests if stored is None else requests.join(stored.select("run_id").distinct(), "run_id", "left_anti")
    if stored is None or not missing.isEmpty():
        append_page_log(fetch_requests(missing, ask, retries), page_log)
    answers = read_page_log(spark, page_log).join(requests.select("run_id").distinct(), "run_id", "left_semi")
    pages = answers.unionByName(samples.where(F.col("source_type") == "file"))
    return run_from_log(spark, pages, layout, settings, fallback_allowed, contract)
