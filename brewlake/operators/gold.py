"""Gold: distinct entity counts per run and location, and the derived grains."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.contract import BREWERIES, DatasetContract
from brewlake.functions.time import timestamp_literal


def gold_counts(silver: DataFrame, generated_at: datetime, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Distinct non-null keys per run and dimension group; a null dimension is
    its own group.  Silver holds one row per (run, key), so ``count(key)`` is the
    distinct count and aggregates map-side in one exchange."""
    dims = list(contract.dimensions)
    return (
        silver.groupBy("run_id", *dims)
        .agg(F.count(contract.key).alias(contract.count_column))
        .select(*dims, contract.count_column, "run_id", timestamp_literal(generated_at).alias("generated_at_utc"))
    )


def gold_rollup(gold: DataFrame) -> DataFrame:
    """Sums of published counts per run at the three documented grains: type,
    type and country, type, country and state.

    One ``GROUPING SETS`` aggregate reads gold once; ``grouping_id`` names the
    grain, so a rolled-up null is never confused with a null type, which stays
    a group of its own at every grain."""
    t, c, s = F.col("brewery_type"), F.col("country"), F.col("state_province")
    r = F.col("run_id")
    agg = gold.groupingSets([[r, t], [r, t, c], [r, t, c, s]], r, t, c, s).agg(
        F.sum("brewery_count").cast("bigint").alias("brewery_count"),
        F.grouping_id().alias("_gid"),
    )
    grain = (
        F.when(F.col("_gid") == 3, F.lit("type"))
        .when(F.col("_gid") == 1, F.lit("type_country"))
        .otherwise(F.lit("type_country_state"))
    )
    return agg.select("run_id", grain.alias("grain"), "brewery_type", "country", "state_province", "brewery_count")


def location_grains(current: DataFrame, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Entities of a current table (one row per key) per country and per
    country and state, for a map view: ``grain`` is ``country`` (state null)
    or ``country_state``.

    One ``GROUPING SETS`` aggregate reads the table once and combines map-side;
    ``grouping_id`` tells a rolled-up state from a null one."""
    c, s = F.col("country"), F.col("state_province")
    agg = current.groupingSets([[c], [c, s]], c, s).agg(
        F.count(contract.key).cast("bigint").alias(contract.count_column), F.grouping_id().alias("_gid")
    )
    grain = F.when(F.col("_gid") == 1, F.lit("country")).otherwise(F.lit("country_state"))
    return agg.select(grain.alias("grain"), "country", "state_province", contract.count_column)
