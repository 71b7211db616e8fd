"""Find the place of every element of a linked list that no machine could hold.

Elements are dealt into blocks. Each block joins the chains that it holds into one
element each, so the list gets shorter; when it fits one block, its order is known,
and the places of the joined elements follow backwards, round by round. Blocks hold
neighbouring ids, so neighbours on the list with near ids are joined at once. Half of
the elements, others in each round, go to the block of their successor instead: a
quarter of the list is thus joined in each round whatever the ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

_BLOCK = 1 << 17


def _join_chains(rows: pa.Table) -> pa.Table:
    """Join each chain of a block into its first element. The others get that one as
    ``owner``, and ``n`` is their distance from it."""
    ids, n = rows["id"].to_numpy(), rows["n"].to_numpy()
    after = rows["next"].combine_chunks().fill_null(-1).to_numpy()
    order = np.argsort(ids)
    at = order[np.minimum(np.searchsorted(ids, after, sorter=order), len(ids) - 1)]
    linked = ids[at] == after
    before = np.arange(len(ids))
    before[at[linked]] = np.flatnonzero(linked)
    first, far = before, np.where(before == np.arange(len(ids)), 0, n[before])
    while np.any(first[first] != first):
        far, first = far + far[first], first[first]
    # The last of a chain gives its successor and, with its distance, its length.
    last = np.flatnonzero(~linked)
    after, size = after.copy(), far.copy()
    head = first[last]
    after[head], size[head] = after[last], far[last] + n[last]
    whole = first == np.arange(len(ids))
    return pa.table({"id": ids, "next": pa.array(after, mask=~whole | (after < 0)), "n": size, "owner": pa.array(ids[first], mask=whole)})


def rank_list(links: DataFrame, path: str, *, block: int = _BLOCK) -> DataFrame:
    """The ``place`` from 0 of each ``id`` of one list, in which ``next`` is the id of the
    successor, null for the last one. Ids are whole numbers from 0, best with neighbours
    close to each other. Rounds are stored under ``path``, which must be new."""
    spark, rounds = links.sparkSession, 0
    links.select("id", "next", F.lit(1).cast("long").alias("n")).write.parquet(f"{path}/list")
    rest = spark.read.parquet(f"{path}/list")
    while True:
        left, top = rest.agg(F.count("*"), F.max("id")).first()
        if left < 2:
            break
        # As many ids for each block as hold about so many elements.
        span = top + 1 if left <= block else max((top + 1) * block // left, 1)
        moved = (F.xxhash64("id", F.lit(rounds)) % 2 == 0) & F.col("next").isNotNull()
        dealt = rest.groupBy(F.floor(F.when(moved, F.col("next")).otherwise(F.col("id")) / span))
        dealt.applyInArrow(_join_chains, "id long, next long, n long, owner long").write.parquet(f"{path}/round={rounds}")
        rest = spark.read.parquet(f"{path}/round={rounds}").where("owner is null").drop("owner")
        rounds += 1
    places = rest.select("id", F.lit(0).cast("long").alias("place"))
    for k in reversed(range(rounds)):
        joined = spark.read.parquet(f"{path}/round={k}").where("owner is not null")
        placed = joined.join(places.withColumnRenamed("id", "owner"), "owner").select("id", (F.col("place") + F.col("n")).alias("place"))
        places.unionAll(placed).write.parquet(f"{path}/places={k}")
        places = spark.read.parquet(f"{path}/places={k}")
    return places
