"""What the landed history says about breweries over time: how many were known at each
date, which ones sources stopped delivering, and how many were delivered in a period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.contract import BREWERIES, DatasetContract
from brewlake.functions.json import field_text, with_json_object
from brewlake.operators.bronze import run_starts
from brewlake.operators.silver import has_key, typed_fields, with_payload_key
from brewlake.plans.keyed import read_keyed, replace_keys
from brewlake.session import checkpoint_root


def gold_history(bronze: DataFrame, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Known breweries per landing date and (type, country, state).

    At a date, a brewery counts where its greatest version landed until then puts it
    (versions go by run start, run id, source, sequence and payload).  Only changes are
    counted: a brewery that appears or moves adds one to its new group and takes one from
    the old, and sums over the dates give every date's counts.  A brewery's window holds
    one row per landing date; groups are spread over the dates between their changes."""
    checkpoint_root(bronze.sparkSession)
    dims = list(contract.dimensions)
    version = F.struct("source_ref", "ingest_seq", "raw_payload")
    keyed = with_payload_key(bronze, contract).groupBy("_key", "landing_date", "run_id").agg(
        F.max(version).alias("version"), F.max(has_key(F.col("_key"))).alias("_keyed")).where("_keyed")
    order = F.struct(F.col("start").isNull().alias("no_start"), "start", "run_id", "version")
    best = keyed.join(run_starts(bronze, "start"), "run_id", "left").groupBy("_key", "landing_date").agg(F.max(order).alias("best"))
    until = Window.partitionBy("_key").orderBy("landing_date")
    known = best.withColumn("best", F.max("best").over(until)).withColumn("before", F.lag("best").over(until))
    moved = known.where(F.col("before").isNull() | (F.col("best") != F.col("before"))).select("_key", "landing_date", F.col("best.version.raw_payload").alias("raw_payload"))
    placed = with_json_object(moved, "raw_payload", "_obj").select("_key", "landing_date", *typed_fields(F.col("_obj"), contract)).select("_key", "landing_date", F.struct(*dims).alias("group"))
    steps = placed.withColumn("left", F.lag("group").over(until)).select("landing_date", F.explode(F.array(
        F.struct("group", F.lit(1).alias("n")), F.struct(F.col("left").alias("group"), F.lit(-1).alias("n")))).alias("step")).where("step.group is not null")
    # Landing dates are few: one row for each day with deliveries.
    dates = bronze.select("landing_date").distinct().withColumn("day", F.row_number().over(Window.orderBy("landing_date"))).checkpoint()
    changes = steps.join(dates, "landing_date").groupBy("step.group", "day").agg(F.sum("step.n").alias("n"))
    days = Window.partitionBy("group").orderBy("day")
    counts = changes.select("group", "day", F.sum("n").over(days).alias("n"), F.lead("day").over(days).alias("next")).where("n > 0")
    last = dates.agg((F.max("day") + 1).alias("end"))
    lasting = counts.crossJoin(F.broadcast(last)).select("group", "n", F.explode(F.sequence("day", F.coalesce("next", "end") - 1)).alias("day"))
    return lasting.join(dates, "day").select("landing_date", "group.*", F.col("n").cast("bigint").alias(contract.count_column))


def delisted(bronze: DataFrame, missed: int = 3, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Per brewery, the ``sources`` that ever delivered it and ``missed_runs``, the least
    number of a source's runs since the last one that did; ``delisted`` from ``missed`` on.

    A source's runs go by run start (runs without one last), then run id; its window
    holds one row per run."""
    runs = bronze.select("source_ref", "run_id").distinct().join(run_starts(bronze, "start"), "run_id")
    later = Window.partitionBy("source_ref").orderBy(F.col("start").isNull().desc(), F.col("start").desc(), F.col("run_id").desc())
    since = runs.select("source_ref", "run_id", (F.row_number().over(later) - 1).alias("since"))
    delivered = with_payload_key(bronze, contract).groupBy("_key", "source_ref", "run_id").agg(F.max(has_key(F.col("_key"))).alias("_keyed")).where("_keyed")
    per_source = delivered.join(since, ["source_ref", "run_id"]).groupBy("_key", "source_ref").agg(F.min("since").alias("since"))
    return per_source.groupBy("_key").agg(F.count(F.lit(1)).alias("sources"), F.min("since").cast("bigint").alias("missed_runs")).select(
        F.col("_key").alias(contract.key), "sources", "missed_runs", (F.col("missed_runs") >= missed).alias("delisted"))


#: Sketches of 2^14 registers: a standard error of 0.8 %.
_SKETCH_BITS = 14
SUMMARIES = T.StructType().add("landing_date", "string").add("country", "string").add("state_province", "string").add("breweries", "binary")


def summarise_deliveries(bronze: DataFrame, path: str, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Store one sketch of the delivered keys per landing date, country and state under
    ``path``, in place of those of the same dates.  Rows without a key or a valid
    ``YYYY-MM-DD`` date are left out."""
    valid = F.col("landing_date").rlike(r"^\d{4}-\d{2}-\d{2}\z") & F.col("landing_date").try_cast("date").isNotNull()
    place = [F.coalesce(field_text("_obj", c), F.lit(contract.defaults[c])).alias(c) for c in ("country", "state_province")]
    rows = with_json_object(bronze.where(valid), "raw_payload", "_obj").select("landing_date", *place, field_text("_obj", contract.source_key).alias("_key"))
    key = F.when(has_key(F.col("_key")), F.col("_key"))
    found = rows.groupBy("landing_date", "country", "state_province").agg(
        F.hll_sketch_agg(key, _SKETCH_BITS).alias("breweries"), F.count(key).alias("n")).where("n > 0")
    return replace_keys(found.select(*SUMMARIES.names), path, "landing_date", SUMMARIES)


def _distinct(sketch: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch)).cast("double").alias("breweries")


def distinct_in_period(spark: SparkSession, path: str, first: str, last: str, by: tuple[str, ...] = ("country", "state_province")) -> DataFrame:
    """Estimated distinct breweries delivered from ``first`` to ``last``, from the stored summaries alone."""
    return read_keyed(spark, path, "landing_date", SUMMARIES).where(F.col("landing_date").between(first, last)).groupBy(*by).agg(_distinct("breweries"))


def reach(spark: SparkSession, path: str, days: int = 28) -> DataFrame:
    """Per landing date and country, the estimated distinct breweries delivered in the
    ``days`` that end with it, from the stored summaries alone."""
    stored = read_keyed(spark, path, "landing_date", SUMMARIES)
    day = F.col("landing_date").cast("date")
    counted = stored.select("country", "breweries", F.explode(F.sequence(day, F.date_add(day, days - 1)).cast("array<string>")).alias("landing_date"))
    return counted.join(stored.select("landing_date").distinct(), "landing_date").groupBy("landing_date", "country").agg(_distinct("breweries"))
