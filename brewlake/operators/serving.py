"""Serving queries over published gold and recorded checks (the dashboard's data).

Rankings are per run, so each window holds one run's gold groups, a number
bounded by the dimension domains, never the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.functions.labels import check_status_label, title_words
from brewlake.operators.ops import current_events


def _keep(gold: DataFrame, types: Sequence[str] = (), states: Sequence[str] = ()) -> DataFrame:
    """Rows whose type and state are in the chosen lists; an empty list keeps all."""
    out = gold
    if types:
        out = out.where(F.col("brewery_type").isin(*types))
    if states:
        out = out.where(F.col("state_province").isin(*states))
    return out


def filter_gold(gold: DataFrame, types: Sequence[str] = (), states: Sequence[str] = ()) -> DataFrame:
    """Filtered gold with a per-run display ``position``: count descending, then
    state, type and country ascending with nulls last; ties share a position."""
    kept = _keep(gold, types, states)
    w = Window.partitionBy("run_id").orderBy(
        F.col("brewery_count").desc_nulls_last(),
        F.col("state_province").asc_nulls_last(),
        F.col("brewery_type").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
    )
    return kept.withColumn("position", F.rank().over(w).cast("bigint"))


def counts_by_type(gold: DataFrame) -> DataFrame:
    """Summed counts per run and non-null type, largest first."""
    sums = gold.where(F.col("brewery_type").isNotNull()).groupBy("run_id", "brewery_type").agg(
        F.sum("brewery_count").cast("bigint").alias("brewery_count")
    )
    w = Window.partitionBy("run_id").orderBy(F.col("brewery_count").desc())
    return sums.withColumn("position", F.rank().over(w).cast("bigint"))


def counts_by_state(gold: DataFrame) -> DataFrame:
    """Summed counts per run and non-null state name (countries merged), smallest first."""
    sums = gold.where(F.col("state_province").isNotNull()).groupBy("run_id", "state_province").agg(
        F.sum("brewery_count").cast("bigint").alias("brewery_count")
    )
    w = Window.partitionBy("run_id").orderBy(F.col("brewery_count").asc())
    return sums.withColumn("position", F.rank().over(w).cast("bigint"))


def kpi_summary(
    gold: DataFrame, quality: DataFrame, types: Sequence[str] = (), states: Sequence[str] = ()
) -> DataFrame:
    """Per run: total, distinct types and states of filtered gold, failed checks.

    Gold and check rows are stacked and reduced by one grouped aggregate; runs
    with rows in either table get a line, zeros where nothing is kept."""
    kept = F.lit(True)
    if types:
        kept = kept & F.coalesce(F.col("brewery_type").isin(*types), F.lit(False))
    if states:
        kept = kept & F.coalesce(F.col("state_province").isin(*states), F.lit(False))
    g = gold.select(
        "run_id",
        F.when(kept, F.col("brewery_count")).alias("_count"),
        F.when(kept, F.col("brewery_type")).alias("_type"),
        F.when(kept, F.col("state_province")).alias("_state"),
        F.lit(0).alias("_failed"),
    )
    q = quality.select(
        "run_id", F.lit(None).cast("bigint").alias("_count"), F.lit(None).cast("string").alias("_type"),
        F.lit(None).cast("string").alias("_state"),
        F.when(F.lower("status") == "fail", 1).otherwise(0).alias("_failed"),
    )
    return g.unionByName(q).groupBy("run_id").agg(
        F.coalesce(F.sum("_count"), F.lit(0)).cast("bigint").alias("total_breweries"),
        F.count_distinct("_type").cast("bigint").alias("brewery_types"),
        F.count_distinct("_state").cast("bigint").alias("states"),
        F.sum("_failed").cast("bigint").alias("failed_checks"),
    )


def filter_options(gold: DataFrame) -> DataFrame:
    """Distinct non-null types and states, ranked by code point within each.

    Values are ranked over (dimension, value) with the range-partitioned rank;
    a dimension's first position is subtracted to restart at 1."""
    from brewlake.operators.ranking import rank_by_group_keys

    values = gold.select(
        F.explode(
            F.array(
                F.struct(F.lit("brewery_type").alias("dimension"), F.col("brewery_type").alias("value")),
                F.struct(F.lit("state_province").alias("dimension"), F.col("state_province").alias("value")),
            )
        ).alias("o")
    ).select("o.*").where(F.col("value").isNotNull()).distinct()
    ranked = rank_by_group_keys(values, [F.col("dimension"), F.col("value")])
    # Two rows, one per dimension: its first position.
    starts = ranked.groupBy("dimension").agg(F.min("position").alias("_first"))
    return ranked.join(F.broadcast(starts), "dimension").select(
        "dimension", "value", (F.col("position") - F.col("_first") + 1).cast("bigint").alias("position")
    )


def checks_by_layer_status(quality: DataFrame) -> DataFrame:
    """Named checks per run, stored layer and display status."""
    rows = quality.where(F.col("layer").isNotNull() & F.col("status").isNotNull())
    return rows.groupBy("run_id", "layer", check_status_label("status").alias("status")).agg(
        F.count("check_name").cast("bigint").alias("checks")
    )


def quality_by_layer(quality: DataFrame) -> DataFrame:
    """Per run and title-cased layer: failed and total checks and a verdict."""
    rows = quality.where(F.col("layer").isNotNull())
    agg = rows.groupBy("run_id", title_words("layer").alias("layer")).agg(
        F.count_if(F.lower("status") == "fail").cast("bigint").alias("failed_checks"),
        F.count(F.lit(1)).cast("bigint").alias("total_checks"),
    )
    verdict = F.when(F.col("failed_checks") > 0, F.lit("Attention")).otherwise(F.lit("Passed"))
    return agg.select("run_id", "layer", verdict.alias("status"), "failed_checks", "total_checks")


def health_state(quality: DataFrame, events: DataFrame) -> DataFrame:
    """Per run: Unknown without checks, Attention if any failed, else Healthy."""
    q = quality.select("run_id", F.lit(1).alias("_n"), F.when(F.lower("status") == "fail", 1).otherwise(0).alias("_f"))
    e = events.select("run_id", F.lit(0).alias("_n"), F.lit(0).alias("_f"))
    agg = q.unionByName(e).groupBy("run_id").agg(F.sum("_n").alias("_n"), F.sum("_f").alias("_f"))
    health = (
        F.when(F.col("_n") == 0, F.lit("Unknown"))
        .when(F.col("_f") > 0, F.lit("Attention"))
        .otherwise(F.lit("Healthy"))
    )
    return agg.select("run_id", health.alias("health"))


def gold_run_diff(gold: DataFrame, events: DataFrame) -> DataFrame:
    """Per stage, group-by-group changes between each gold run and the previous
    gold run of the same stage (by greatest ``generated_at_utc``, then run id)."""
    dims = ["brewery_type", "country", "state_province"]
    stage_of = current_events(events).select("run_id", "stage")
    runs = gold.groupBy("run_id").agg(F.max("generated_at_utc").alias("_g")).join(stage_of, "run_id")
    w = Window.partitionBy("stage").orderBy("_g", "run_id")
    chain = runs.select("run_id", "stage", F.lag("run_id").over(w).alias("_before"), F.lead("run_id").over(w).alias("_after"))
    # Dealt out by run before anything is summed: a stage's whole gold would not fit one task.
    counts = gold.repartition("run_id").groupBy("run_id", *dims).agg(F.sum("brewery_count").cast("bigint").alias("_c"))
    # A run's counts are the current ones of its own change and the previous ones of the next run's.
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("run_id"), F.col("_before").alias("previous_run_id"), none.alias("_prev"), F.col("_c").alias("_cur")),
        F.struct(F.col("_after").alias("run_id"), F.col("run_id").alias("previous_run_id"), F.col("_c").alias("_prev"), none.alias("_cur")),
    )
    both = counts.join(chain.hint("merge"), "run_id").select("stage", *dims, F.inline(sides)).where(
        F.col("run_id").isNotNull() & F.col("previous_run_id").isNotNull()
    ).groupBy("stage", "run_id", "previous_run_id", *dims).agg(
        F.sum("_prev").cast("bigint").alias("previous_count"), F.sum("_cur").cast("bigint").alias("current_count")
    )
    return both.withColumn("delta", (F.col("current_count") - F.col("previous_count")).cast("bigint")).where(
        F.col("delta") != 0
    ).select("stage", "run_id", "previous_run_id", *dims, "previous_count", "current_count", "delta")


def quality_detail(quality: DataFrame) -> DataFrame:
    """All checks ordered by stored layer, status and name (nulls last), with
    display status labels and parsed check times.

    Positions are computed on the distinct (layer, status, name) tuples, a set
    bounded by the check catalogue, then joined back."""
    from brewlake.functions.time import parse_utc_timestamp
    from brewlake.operators.ranking import rank_by_group_keys

    ranked = rank_by_group_keys(quality, [F.col("layer"), F.col("status"), F.col("check_name")])
    return ranked.select(
        "position", "layer", "check_name", check_status_label("status").alias("status"), "metric_name",
        "metric_value", "run_id", "message", parse_utc_timestamp("checked_at_utc").alias("checked_at"),
    )
