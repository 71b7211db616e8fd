"""Trees of shared openings, and list ranking, against plain Python. All chat turns are made up."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from brewlake.llm import prefix_trie as module
from brewlake.llm.list_ranking import rank_list
from brewlake.llm.prefix_trie import key_digests, prefix_trie


@pytest.mark.parametrize("size, shuffled", [(0, False), (1, False), (2, True), (1500, False), (1500, True)])
def test_list_ranking(spark, tmp_path, size, shuffled):
    ids = list(range(size))
    if shuffled:
        random.Random(1).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, [*ids[1:], None])) if ids else [], "id long, next long")
    found = rank_list(links, f"{tmp_path}/ranks", block=100)
    assert {r.id: r.place for r in found.collect()} == {k: n for n, k in enumerate(ids)}


def _plain(talks):
    """Nodes and ends of {conversation: turns}."""
    starts, below, nodes, ends = defaultdict(list), defaultdict(set), {}, set()
    for key, turns in talks.items():
        for n in range(len(turns) + 1):
            starts[tuple(turns[:n])].append(key)
            if n:
                below[tuple(turns[: n - 1])].add(tuple(turns[:n]))
    for path in sorted(starts, key=len, reverse=True):
        inner = [nodes[p] for p in below[path]]
        own = (len(starts[path]) - 1) * len(path[-1][1]) if path else 0
        nodes[path] = (min(starts[path]), len(path), min(starts[path[:-1]]) if path else None, len(starts[path]), len(inner),
                       sum(n[5] for n in inner) or 1, own + sum(n[6] for n in inner))
    for key, turns in talks.items():
        ends.add((nodes[tuple(turns)][0], len(turns), key))
    return set(nodes.values()), ends


@pytest.mark.parametrize("piece_bits", [16, 2])  # as in use, and with long conversations read in pieces
def test_tree_matches_plain_python(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(module, "_PIECE_BITS", piece_bits)
    draw = random.Random(4)
    talks = {k: [(draw.choice(["user", ""]), draw.choice(["", "hé", "hello", "long " * 40])) for _ in range(draw.randrange(6))] for k in range(-40, 160)}
    talks |= {k: talks[3] for k in range(200, 240)}  # the same conversation, many times
    talks[300] = talks[5] + [("user", str(k % 3)) for k in range(60)]
    rows = [(k, n, *[v or draw.choice([None, ""]) for v in turn], 1) for k, turns in talks.items() for n, turn in enumerate(turns, 1)]
    rows += [(k, None, None, None, 1) for k, turns in talks.items() if not turns]
    nodes, ends = prefix_trie(spark.createDataFrame(rows, "conv_id long, place int, role string, text string, depth int").repartition(4))
    want, last = _plain(talks)
    assert {tuple(r) for r in nodes.collect()} == want and nodes.count() == len(want)
    assert {tuple(r) for r in ends.collect()} == last


def test_no_conversations(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], "conv_id long, place int, role string, text string"))
    assert nodes.count() == ends.count() == 0


def test_digest_of_keys(spark, monkeypatch):
    monkeypatch.setattr(module, "_PIECE_BITS", 3)
    keys = {"a": range(-20, 50, 3), "b": [7], "c": range(1000)}
    rows = spark.createDataFrame([(g, k) for g, ks in keys.items() for k in ks], "g string, k long").orderBy(F.rand(1))
    want = {g: sha256(",".join(map(str, sorted(ks))).encode()).hexdigest() for g, ks in keys.items()}
    assert {r.g: r.digest for r in key_digests(rows, ["g"], "k").collect()} == want
