"""Nearest neighbours against brute force, over made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from brewlake.llm import neighbours
from brewlake.llm.neighbours import _near, nearest

SCHEMA = "vec_id long, vector array<double>, rank string"


def _table(spark, vectors):
    return spark.createDataFrame([(k, None if v is None else [None if x is None else float(x) for x in v], "x") for k, v in vectors], SCHEMA).repartition(4)


def _brute(vectors, k):
    """Of (key, vector) pairs: each tenth key's ``k`` nearest others, ties to smaller keys."""
    keys, rows = np.array([k for k, _ in vectors]), np.array([v for _, v in vectors], float)
    out = {}
    for at in np.flatnonzero(keys % 10 == 0):
        far = np.sqrt(((rows - rows[at]) ** 2).sum(1))
        out[int(keys[at])] = [(int(keys[i]), far[i]) for i in np.lexsort((keys, far)) if i != at][:k]
    return out


def _found(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_few_vectors_are_ranked_exactly(spark):
    draw = np.random.default_rng(1)
    plain = [(k, v) for k, v in enumerate(draw.normal(size=(300, 12)).tolist())]
    plain += [(k, [1.0] * 12) for k in range(300, 340)]  # more copies than neighbours are asked for
    odd = [(400, None), (410, []), (420, [0.0] * 12), (430, [float("nan")] * 12), (440, [float("inf"), *[1.0] * 11]), (450, [None, *[1.0] * 11]), (None, [1.0] * 12)]
    rows = _table(spark, [*plain, *odd, plain[7], plain[20]])
    found, want = _found(nearest(rows, F.col("vec_id") % 10 == 0, k=5)), _brute(plain, 5)
    assert {q: [k for k, _ in v] for q, v in found.items()} == {q: [k for k, _ in v] for q, v in want.items()}
    assert all(np.allclose([s for _, s in found[q]], [s for _, s in want[q]]) for q in want)


def test_no_or_too_few_vectors(spark):
    assert nearest(_table(spark, [(0, [1.0, 2.0])]).limit(0), F.lit(True)).count() == 0
    assert nearest(_table(spark, [(0, [1.0, 2.0])]), F.lit(True)).count() == 0
    assert _found(nearest(_table(spark, [(0, [1.0, 2.0]), (1, [1.0])]), F.col("vec_id") == 0)) == {0: [(1, 2.0)]}


@pytest.mark.parametrize("spread", [1.0, 0.02])
def test_hashing_finds_most_neighbours_in_many_blocks(spark, monkeypatch, spread):
    """Vectors in loose groups, found by comparing codes, and in tight ones, by flipped bits."""
    monkeypatch.setattr(neighbours, "_BLOCK_ROWS", (200, 200))
    draw = np.random.default_rng(2)
    middle = draw.normal(size=(100, 24))
    vectors = list(enumerate(np.repeat(middle, 30, 0) + spread * draw.normal(size=(3000, 24))))
    found = _found(nearest(_table(spark, vectors), F.col("vec_id") % 10 == 0, k=10, candidates=200, sample_rows=1000))
    want = _brute(vectors, 10)
    assert all(len(found[q]) == 10 for q in want)
    assert np.mean([len({k for k, _ in found[q]} & {k for k, _ in want[q]}) / 10 for q in want]) > 0.9


def test_looking_up_flipped_keys_equals_comparing_all():
    draw = np.random.default_rng(3)
    key = np.uint64(draw.integers(1 << 62))
    flipped = [key ^ np.uint64(sum(1 << int(b) for b in draw.choice(64, n, replace=False))) for n in draw.integers(0, 5, 9000)]
    keys = np.sort(np.array([*flipped, key, key], np.uint64))
    for most in range(4):
        want = np.flatnonzero(np.bitwise_count(keys ^ key) <= most)
        assert sorted(_near(keys, key, most)) == want.tolist()
