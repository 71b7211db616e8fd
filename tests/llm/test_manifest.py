"""Merkle manifests against a tree built in plain Python. All rows are made up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from brewlake.llm.manifest import audit

FIELDS = ["doc_id", "lang", "text"]


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _tree(nodes):
    """The root, and each leaf's siblings before and after it, level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            first = place // 8 * 8
            proofs[k].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 8])))
            at[k] = place // 8
        nodes = [_hash(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 9, "": 65, None: 3}, {"en": 700, "é": 513, None: 512}, {f"l{k}": 2 for k in range(10)}])
def test_manifest_matches_plain_tree(spark, sizes):
    rows = [(k, lang, None if k % 7 == 3 else f"Té {k}" * (k % 3)) for n, (lang, size) in enumerate(sizes.items()) for k in range(1000 * n, 1000 * n + size)]
    rows.append(rows[0])  # a repeated row is a leaf of its own
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, tree string").repartition(5)
    received = F.struct("doc_id", "lang", F.lower("text").alias("text"))
    found = audit(table.withColumn("received", received), FIELDS, tree="lang", order="doc_id", received="received").collect()

    by_lang = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        by_lang.setdefault(r[1], []).append(r)
    trees = [_tree([_leaf(r) for r in group]) for group in by_lang.values()]
    root, above = _tree([r for r, _ in trees])
    want = []
    for group, (subroot, proofs), rest in zip(by_lang.values(), trees, above, strict=True):
        for row, proof in zip(group, proofs, strict=True):
            node = _leaf((*row[:2], row[2] and row[2].lower()))
            for before, after in proof + rest:
                node = _hash(before, node, after)
            want.append((row[0], _leaf(row), subroot, root, proof + rest, node, node == root))
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof], r.folded_root, r.verified) for r in found) == sorted(want)
    assert any(r.verified for r in found)


def test_no_rows(spark):
    table = spark.createDataFrame([], "doc_id long, lang string, text string").withColumn("received", F.struct(*FIELDS))
    assert audit(table, FIELDS, tree="lang", order="doc_id", received="received").count() == 0
