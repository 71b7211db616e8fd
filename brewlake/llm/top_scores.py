"""Exact top-k inner products with an impact-ordered index.

Vector components are small integers. The index of a block of vectors stores, for
each dimension, posting segments by impact: a component ``x`` is the sum of parts of
falling size (multiples of 64, of 8, and a rest), and each size is one segment level
over all vectors. A query is scored at a time level by level, largest impacts first.
After each level, what the later ones can still add is bounded; a vector whose upper
bound is below the k-th best lower bound is out for good. Scoring stops when few
enough vectors are left, and these are rescored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from brewlake.llm.vectors import matrix, search_blocks

#: Vectors of one block: at least, and at most.
_BLOCK_ROWS = 1 << 12, 1 << 17
_TILE = 256


class Index:
    """Posting segments of a block of integer vectors, by falling impact."""

    def __init__(self, vectors: np.ndarray, step: int = 8):
        self.vectors = vectors
        steps, top = [1], int(np.abs(vectors).max(initial=0))
        while steps[-1] * step <= top:
            steps.append(steps[-1] * step)
        self.levels, self.rest, left = [], [], vectors
        for size in reversed(steps):
            part = left // size * size
            left = left - part  # 0 to size - 1, or nothing after the last level
            self.levels.append(part.astype(np.float32))
            self.rest.append((left.min(0, initial=0), left.max(0, initial=0)))

    def top(self, queries: np.ndarray, k: int, own: np.ndarray | None = None):
        """(query, vector, score) of all vectors that may be among a query's ``k`` best.
        ``own[query]``: a vector to leave out, or -1."""
        at, vector, n = [], [], len(self.vectors)
        for first in range(0, len(queries), _TILE):
            tile = queries[first : first + _TILE]
            alive = np.ones((len(tile), n), bool)
            if own is not None:
                mine = own[first : first + _TILE]
                alive[np.flatnonzero(mine >= 0), mine[mine >= 0]] = False
            up, down = np.maximum(tile, 0), np.minimum(tile, 0)
            score = np.zeros((len(tile), n), np.float64)
            for level, (least, most) in zip(self.levels, self.rest, strict=True):
                score += tile.astype(np.float32) @ level.T
                above = (up @ most + down @ least)[:, None]
                below = (up @ least + down @ most)[:, None]
                if n > k:
                    bar = np.partition(np.where(alive, score, -np.inf), n - k, axis=1)[:, n - k, None] + below
                    alive &= score + above >= bar
                if alive.sum() <= 2 * k * len(tile):
                    break
            query, found = np.nonzero(alive)
            at.append(query + first)
            vector.append(found)
        at, vector = np.concatenate(at), np.concatenate(vector)
        return at, vector, np.einsum("ij,ij->i", queries[at], self.vectors[vector])


def _index(k: int, width: int):
    def index(stored: pa.Table):
        own_ids, whole = stored["id"].to_numpy(), Index(matrix(stored["vector"].combine_chunks(), width, np.int64))
        order = np.argsort(own_ids, kind="stable")
        repeats = int(np.unique(own_ids, return_counts=True)[1].max()) - 1  # other rows with a query's key fall out below

        def answer(queries: pa.RecordBatch) -> pa.RecordBatch:
            ids = queries["id"].to_numpy()
            # Each vector's own query, if it is one, is answered without it.
            place = np.minimum(np.searchsorted(own_ids, ids, sorter=order), len(order) - 1)
            own = np.where(own_ids[order][place] == ids, order[place], -1)
            at, vector, score = whole.top(matrix(queries["vector"], width, np.int64), k + repeats, own)
            keep = ids[at] != own_ids[vector]
            at, vector, score = at[keep], vector[keep], score[keep]
            # Only a block's own k best can be among the k best of all.
            order_ = np.lexsort((own_ids[vector], -score, at))
            at, vector, score = at[order_], vector[order_], score[order_]
            keep = np.arange(len(at)) - np.searchsorted(at, at) < k
            return pa.record_batch({"query_id": ids[at[keep]], "id": own_ids[vector[keep]], "score": score[keep]})
        return answer
    return index


def top_scores(vectors: DataFrame, is_query, *, k: int = 20, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of each query vector with the other vectors.

    ``vector`` is an array of integers, of up to about a million in size. Queries are
    the rows where ``is_query`` holds. Returns ``query_id``, ``rank`` from 1, ``key``
    and ``score``; ties go to the smaller key; fewer rows if there are fewer vectors.
    Vectors that are null or hold a null take no part, nor do rows without a key;
    shorter vectors count as filled up with zeros. Rows that repeat a query's key are
    that query's own.
    """
    usable = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull())).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"))
    queries = usable.join(vectors.where(is_query).select(F.col(key).cast("long").alias("id")).distinct(), "id").dropDuplicates(["id"])
    total, width = usable.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = -(-total // min(max(total // (2 * tasks), _BLOCK_ROWS[0]), _BLOCK_ROWS[1])) or 1
    # Every query meets every block of vectors; only queries are copied.
    sent = usable.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("block"), F.lit(False).alias("is_query")).unionAll(
        queries.select("id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))), F.lit(True)))
    best = search_blocks(sent, max(tasks, 1), _index(k, width), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def nearest_embeddings(spark, root: str) -> DataFrame:
    """The 20 best matches of every twentieth stored embedding, in 64ths."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    plain = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = rows.where(plain).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return top_scores(vectors, F.col("vec_id") % 20 == 0)
