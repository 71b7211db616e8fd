"""Entity history: what changed for each entity from one run to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.contract import BREWERIES, DatasetContract
from brewlake.operators.bronze import run_starts
from brewlake.operators.ops import current_events
from brewlake.session import checkpoint_root
from brewlake.operators.ranking import rank_by_group_keys
from brewlake.operators.silver import has_key, latest_versions, type_survivors, with_payload_key


def change_log(bronze: DataFrame, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Per entity key and run: each silver field whose value differs from the
    entity's previous run, with the previous and current values as text.

    Runs are ordered by their start (earliest parsed ingest time; runs without
    one last), then run id.  An entity's first run has no previous run and
    gives no rows.  Silver keeps one row per (run, key), so each entity's
    window holds at most one row per run, however often a source repeated it.
    """
    survivors = latest_versions(bronze, ["run_id", "_key"], contract, keyed_only=True).drop("_key")
    silver = type_survivors(survivors, contract)
    starts = run_starts(bronze, "_start")
    rows = silver.join(starts, "run_id")
    order = Window.partitionBy(contract.key).orderBy(
        F.col("_start").isNull(), F.col("_start"), F.col("run_id")
    )
    fields = [c for c in contract.silver_columns if c != contract.key]
    lagged = rows.select(
        contract.key, "run_id", F.lag("run_id").over(order).alias("previous_run_id"),
        *[F.col(c).alias(c) for c in fields],
        *[F.lag(c).over(order).alias(f"_prev_{c}") for c in fields],
    ).where(F.col("previous_run_id").isNotNull())
    changes = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                F.col(f"_prev_{c}").cast("string").alias("previous_value"),
                F.col(c).cast("string").alias("current_value"),
                (~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))).alias("changed"),
            )
            for c in fields
        ]
    )
    return (
        lagged.select(contract.key, "run_id", "previous_run_id", F.inline(changes))
        .where("changed")
        .drop("changed")
    )


def run_key_churn(bronze: DataFrame, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Per landed run, how its set of entity keys differs from the previous
    landed run's: ``keys`` (distinct non-empty payload keys), ``new_keys`` (not
    in the previous run), ``dropped_keys`` (in the previous run only) and
    ``retained_keys`` (in both).  Each run is a snapshot of the source, so this
    shows entities appearing and disappearing between snapshots.

    Runs are ordered as in ``change_log`` (start, runs without one last, then
    run id); ``position`` is a run's place in that order.  The first run has
    no previous run and null comparisons.  Rows with a null ``run_id`` belong to
    no run and are left out.

    Work is on distinct ``(run, key)`` pairs (a key repeated many times in a run
    is one pair after a map-side combine).  Runs are ordered by a distributed
    rank and paired with their predecessor by a join on position; that table
    (one row per run) is checkpointed once, since it is read several times.
    Each pair is emitted for its own run and, marked as previous, for the next
    run; one aggregate on ``(run, key)``, where at most two rows meet, then
    tells new, dropped and retained keys apart.
    """
    landed = bronze.where(F.col("run_id").isNotNull())
    starts = run_starts(landed, "_start")
    ranked = rank_by_group_keys(starts, [F.col("_start").isNull(), F.col("_start"), F.col("run_id")])
    runs = ranked.select("run_id", "position")
    prev = runs.select(F.col("run_id").alias("previous_run_id"), (F.col("position") + 1).alias("position"))
    checkpoint_root(bronze.sparkSession)
    order = runs.join(prev, "position", "left").checkpoint()
    return _compared_with_previous(landed, order, ["run_id", "position", "previous_run_id"], contract)


def stage_key_churn(bronze: DataFrame, events: DataFrame, contract: DatasetContract = BREWERIES) -> DataFrame:
    """:func:`run_key_churn` within each stage: a run is compared with the landed run
    just before it of the same ``stage``, that of its current event.

    Runs without an event have no stage and are compared with nothing.  The keys are
    counted as ``breweries``, ``new_breweries``, ``dropped_breweries`` and
    ``retained_breweries``.  A stage's window holds one row per run.
    """
    landed = bronze.where(F.col("run_id").isNotNull())
    stages = current_events(events).select("run_id", "stage")
    in_stage = Window.partitionBy("stage").orderBy(F.col("_start").isNull(), "_start", "run_id")
    previous = F.when(F.col("stage").isNotNull(), F.lag("run_id").over(in_stage))
    checkpoint_root(bronze.sparkSession)
    order = run_starts(landed, "_start").join(stages, "run_id", "left").select("run_id", "stage", previous.alias("previous_run_id")).checkpoint()
    churn = _compared_with_previous(landed, order, ["run_id", "stage", "previous_run_id"], contract)
    names = {"keys": "breweries", "new_keys": "new_breweries", "dropped_keys": "dropped_breweries", "retained_keys": "retained_breweries"}
    return churn.withColumnsRenamed(names)


def _compared_with_previous(landed: DataFrame, order: DataFrame, columns: list[str], contract: DatasetContract) -> DataFrame:
    """For each run of ``order``, its keys and how they differ from those of its ``previous_run_id``."""
    keyed = with_payload_key(landed, contract)
    pairs = (
        keyed.groupBy("run_id", "_key").agg(F.max(has_key(F.col("_key"))).alias("_keyed"))
        .where("_keyed").select("run_id", "_key")
    )
    following = order.where(F.col("previous_run_id").isNotNull()).select(
        F.col("previous_run_id").alias("run_id"), F.col("run_id").alias("_next")
    )
    sides = F.array(
        F.struct(F.col("run_id").alias("run_id"), F.lit(True).alias("cur")),
        F.struct(F.col("_next").alias("run_id"), F.lit(False).alias("cur")),
    )
    placed = (
        pairs.join(following, "run_id", "left")
        .select("_key", F.inline(sides))
        .where(F.col("run_id").isNotNull())
    )
    flags = placed.groupBy("run_id", "_key").agg(
        F.max(F.col("cur")).alias("_in_cur"), F.max(~F.col("cur")).alias("_in_prev")
    )
    in_cur, in_prev = F.col("_in_cur"), F.col("_in_prev")
    counts = flags.groupBy("run_id").agg(
        F.count_if(in_cur).alias("keys"),
        F.count_if(in_cur & ~in_prev).alias("new_keys"),
        F.count_if(~in_cur & in_prev).alias("dropped_keys"),
        F.count_if(in_cur & in_prev).alias("retained_keys"),
    )
    out = order.join(counts, "run_id", "left")
    first = F.col("previous_run_id").isNull()

    def compared(c):
        return F.when(~first, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)

    return out.select(
        *columns, F.coalesce(F.col("keys"), F.lit(0)).cast("bigint").alias("keys"),
        compared("new_keys"), compared("dropped_keys"), compared("retained_keys"),
    )
