"""Approximate aggregates with bounded error, for baselines over long history.

Both use fixed-size mergeable sketches (HyperLogLog++ and Greenwald-Khanna
quantile summaries), so partial aggregates combine map-side and the shuffle
carries one small sketch per group and task, whatever a group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.contract import BREWERIES, DatasetContract
from brewlake.functions.json import field_text, with_json_object
from brewlake.operators.silver import has_key
from brewlake.operators.ops import current_events

# HyperLogLog++ relative standard deviation: 1%, so a 5% error bound sits
# beyond five standard deviations.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by_location(bronze: DataFrame, contract: DatasetContract = BREWERIES) -> DataFrame:
    """Estimated distinct non-empty payload ids per (country, state) over all
    landed rows; null locations become the contract default."""
    parsed = with_json_object(bronze.select("raw_payload"), "raw_payload", "_obj")
    obj = F.col("_obj")
    key = field_text(obj, contract.source_key)
    cols = []
    for name in ("country", "state_province"):
        c = field_text(obj, name)
        if name in contract.defaults:
            c = F.coalesce(c, F.lit(contract.defaults[name]))
        cols.append(c.alias(name))
    rows = parsed.select(key.alias("_key"), *cols)
    keyed = has_key(F.col("_key"))
    # Keyless rows are kept out by conditions inside the aggregate, not by a
    # filter, which Spark would push below the parse and so parse twice.
    agg = rows.groupBy("country", "state_province").agg(
        F.approx_count_distinct(F.when(keyed, F.col("_key")), rsd=DISTINCT_RSD).cast("double").alias("breweries"),
        F.count_if(keyed).alias("_keyed_rows"),
    )
    return agg.where(F.col("_keyed_rows") > 0).select("country", "state_province", "breweries")


def approx_volume_quantiles(events: DataFrame) -> DataFrame:
    """Per stage: runs, and approximate p50/p90/p99 of current events' input volume."""
    cur = current_events(events).where(F.col("records_in").isNotNull())
    q = F.percentile_approx("records_in", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = cur.groupBy("stage").agg(F.count(F.lit(1)).cast("bigint").alias("runs"), q.alias("_q"))
    return agg.select(
        "stage", "runs", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )
