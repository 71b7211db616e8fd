"""Approximate nearest neighbours by multi-index hashing.

Each vector gets a binary code: it is turned by a rotation that is learned on a
sample so that the signs of its components say as much as they can, and the signs are
the bits. A code is split into pieces, and each piece has an index of its own. If two
codes differ in at most ``r`` bits, at least one piece differs in at most ``r`` divided
by the number of pieces; so looking up each piece with that many bits flipped finds
every code within ``r``. What is found is ranked by the distance of the vectors.

Every query has a radius of its own, taken from its distances to the sample: wide
enough for about ``candidates`` codes, whatever the number of vectors.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from brewlake.llm.sampling import bounded_sample
from brewlake.llm.vectors import finite, matrix, search_blocks
from brewlake.session import job_root

BITS, PIECES = 256, 4
_WIDE = BITS // PIECES
#: Vectors of one block of an index: at least, and at most.
_BLOCK_ROWS = 1 << 14, 1 << 18


class Codes:
    """A centre and a rotation learned by alternating between codes and rotation,
    and the codes of the sample."""

    def __init__(self, sample: np.ndarray, rounds: int = 30):
        draw = np.random.default_rng(5)
        self.centre = sample.mean(0) if len(sample) else np.zeros(sample.shape[1])
        _, _, axes = np.linalg.svd(sample - self.centre, full_matrices=False)
        lift = np.linalg.qr(draw.normal(size=(BITS, BITS)))[0]
        turn = axes[:BITS].T @ lift[: min(len(axes), BITS)]
        spread, rotation = (sample - self.centre) @ turn, np.eye(BITS)
        for _ in range(rounds):
            left, _, right = np.linalg.svd(spread.T @ np.sign(spread @ rotation))
            rotation = left @ right
        self.turn = turn @ rotation
        self.sample = self.of(sample)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of one unsigned number for each piece."""
        bits = (vectors[:, : len(self.centre)] - self.centre) @ self.turn > 0
        return np.packbits(bits, axis=1).view(np.uint64)

    def radius(self, codes: np.ndarray, rank: int) -> np.ndarray:
        """Bits within which each code has ``rank`` codes of the sample."""
        if rank >= len(self.sample):
            return np.full(len(codes), BITS)
        return np.array([np.partition(np.bitwise_count(self.sample ^ code).sum(1, dtype=int), rank)[rank] for code in codes], int)


@cache
def _flips(most: int) -> np.ndarray:
    """All pieces with at most ``most`` bits set."""
    return np.array([sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(_WIDE), n)], np.uint64)


def _near(keys: np.ndarray, key: np.uint64, most: int) -> np.ndarray:
    """Places of the sorted ``keys`` that differ from ``key`` in at most ``most`` bits:
    by looking up each such key, or by comparing all keys where these are fewer."""
    if sum(comb(_WIDE, n) for n in range(most + 1)) >= len(keys):
        return np.flatnonzero(np.bitwise_count(keys ^ key) <= most)
    wanted = _flips(most) ^ key
    first, last = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
    size = last - first
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)


def _index(k: int, width: int):
    def index(stored: pa.Table):
        piece = stored["piece"][0].as_py()
        codes = matrix(stored["code"].combine_chunks(), PIECES, np.int64).view(np.uint64)
        order = np.argsort(codes[:, piece], kind="stable")
        codes, keys = codes[order], codes[order, piece]
        ids, vectors = stored["id"].to_numpy()[order], matrix(stored["vector"].combine_chunks(), width)[order]

        def answer(queries: pa.RecordBatch) -> pa.RecordBatch:
            found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
            asked = zip(queries["id"].to_numpy(), matrix(queries["code"], PIECES, np.int64).view(np.uint64),
                        queries["radius"].to_numpy(), matrix(queries["vector"], width), strict=True)
            for own, code, radius, vector in asked:
                most = int(radius) // PIECES
                rows = _near(keys, code[piece], most)
                apart = np.bitwise_count(codes[rows] ^ code)
                # Codes that several pieces find count for the first of these.
                rows = rows[(apart.sum(1, dtype=int) <= radius) & ((apart <= most).argmax(1) == piece) & (ids[rows] != own)]
                far = np.sqrt(np.square(vectors[rows] - vector).sum(1))
                best = np.lexsort((ids[rows], far))[:k]
                found.append((np.full(len(best), own), ids[rows][best], far[best]))
            query, at, far = map(np.concatenate, zip(*found, strict=True))
            return pa.record_batch({"query_id": query, "id": at, "score": far})
        return answer
    return index


def _encode(codes: Codes, rank: int, width: int):
    def encode(batches):
        for batch in batches:
            found, asked = codes.of(matrix(batch["vector"], width)), batch["is_query"].to_numpy(zero_copy_only=False)
            radius = np.zeros(len(found), np.int32)
            radius[asked] = codes.radius(found[asked], rank)
            lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * PIECES, found.view(np.int64).ravel())
            yield pa.record_batch({c: batch[c] for c in ("id", "vector", "is_query", "indexed")} | {"code": lists, "radius": radius})
    return encode


def _send(bits: int, parts: np.ndarray):
    """Send each row to the blocks of its pieces, and each query to all blocks that can
    hold a piece near enough. Blocks go by a piece's first ``bits`` bits; ``parts[piece,
    first bits]`` says among how many blocks these rows are dealt."""
    last = np.cumsum(parts).reshape(parts.shape)
    cells = np.arange(parts.shape[1], dtype=np.uint64)

    def send(batches):
        for batch in batches:
            codes = matrix(batch["code"], PIECES, np.int64).view(np.uint64)
            cell = codes >> np.uint64(_WIDE - bits) if bits else np.zeros_like(codes)
            ids, radius = batch["id"].to_numpy(), batch["radius"].to_numpy()
            for query, chosen in enumerate((batch["indexed"], batch["is_query"])):
                rows = np.flatnonzero(chosen.to_numpy(zero_copy_only=False))
                for piece in range(PIECES):
                    own = cell[rows, piece].astype(np.int64)
                    if query:
                        near = np.bitwise_count(cell[rows, piece, None] ^ cells) <= radius[rows, None] // PIECES
                        which, at = np.nonzero(near)
                        n = parts[piece, at]
                        row = np.repeat(rows[which], n)
                        block = np.repeat(last[piece, at], n) - 1 - (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
                    else:
                        row, block = rows, last[piece, own] - 1 - ids[rows] % parts[piece, own]
                    for first in range(0, len(row), 10_000):
                        some = slice(first, first + 10_000)
                        sent = batch.select(["id", "vector", "code", "radius"]).take(pa.array(row[some]))
                        yield pa.record_batch({c: sent[c] for c in sent.schema.names} | {
                            "block": block[some], "piece": np.full(len(sent), piece, np.int32), "is_query": np.full(len(sent), bool(query))})
    return send


def nearest(vectors: DataFrame, is_query, *, k: int = 10, candidates: int = 2000, sample_rows: int = 8192,
            key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """About the ``k`` nearest other vectors of each query, by Euclidean distance.

    Queries are the rows where ``is_query`` holds. Returns ``query_id``, ``rank`` from 1,
    ``key`` and ``score`` (the exact distance); ties go to the smaller key. All other
    vectors are returned where there are no more than ``k``. Vectors that are null, all
    zeros, or hold a null or a number that is not finite take no part, nor do rows
    without a key; shorter vectors count as filled up with zeros. Repeated rows count
    once.

    The rotation is learned from about ``sample_rows`` vectors; all are indexed. More
    ``candidates`` find more of the true neighbours. Keys are whole numbers.
    """
    spark, root = vectors.sparkSession, job_root(vectors.sparkSession, "neighbours")
    usable = vectors.where(F.col(key).isNotNull() & finite(vector) & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    total, width = usable.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    sample = bounded_sample(usable.select("id", "vector"), "id", sample_rows).toArrow()
    codes = Codes(matrix(sample["vector"].combine_chunks(), width))
    rank = max(k + 1, ceil(candidates * len(sample) / max(total, 1)))
    # Of equal vectors, those with the smallest keys are enough to answer any query.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = usable.select("id", "vector").distinct().withColumn("place", place).where(F.col("place") <= k + 1).select("id", "vector", F.lit(False).alias("is_query"), F.lit(True).alias("indexed"))
    asked = usable.where("is_query").distinct().withColumn("indexed", F.lit(False))
    few.unionAll(asked).mapInArrow(_encode(codes, rank, width), few.select("*", F.array(F.lit(0).cast("long")).alias("code"), F.lit(0).alias("radius")).schema
                                   ).write.parquet(f"{root}/codes")
    coded = spark.read.parquet(f"{root}/codes")

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = min(max(total * PIECES // (2 * tasks), _BLOCK_ROWS[0]), _BLOCK_ROWS[1])
    bits = min(ceil(log2(max(total / size, 1))), 12)
    parts = np.zeros((PIECES, 1 << bits), np.int64)
    cell = F.shiftrightunsigned(F.col("piece"), _WIDE - bits) if bits else F.lit(0)
    counted = coded.where("indexed").select(F.posexplode("code").alias("number", "piece")).groupBy("number", cell.alias("cell")).count()
    for number, at, n in counted.collect():  # at most 4 * 2^12 rows
        parts[number, at] = ceil(n / size)
    sent = coded.mapInArrow(_send(bits, parts), coded.select("id", "vector", "code", "radius", F.lit(0).cast("long").alias("block"),
                                                              F.lit(0).alias("piece"), "is_query").schema)
    found = search_blocks(sent, max(tasks, 1), _index(k, width), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def embedding_neighbours(spark, root: str) -> DataFrame:
    """The 10 nearest others of every hundredth stored embedding."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(rows, F.col("vec_id") % 100 == 0)
