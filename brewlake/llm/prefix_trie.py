"""Shared openings of conversations as a tree, with what sharing them would save.

A node is a sequence of turns with which at least one conversation starts. The tree is
walked as an Euler tour: every node has an arc that enters it and one that leaves it, and
each arc names the next. The arcs' places on the tour are found by list ranking; sums over
the tour up to a node's two arcs then give the sum over its subtree, however deep or wide
the tree is.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from brewlake.llm.list_ranking import rank_list
from brewlake.llm.order import numbered
from brewlake.session import job_root

#: Turns, places or keys that are summed or listed at a time.
_PIECE_BITS = 16


def _openings(turns: DataFrame) -> DataFrame:
    """Two 64-bit names of each conversation's first turns, up to each of its turns, and
    the same without the last one. A long conversation is read in pieces."""
    said = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    steps = turns.where("place is not null").select(
        "conv_id", "place", F.shiftright("place", _PIECE_BITS).alias("piece"), F.length(said[1]).cast("long").alias("size"),
        *[F.xxhash64(F.lit(k), "place", *said).alias(f"turn{k}") for k in range(2)])
    here = Window.partitionBy("conv_id", "piece").orderBy("place")
    pieces = steps.groupBy("conv_id", "piece").agg(*[F.expr(f"bit_xor(turn{k})").alias(f"sum{k}") for k in range(2)])
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    earlier = pieces.select("conv_id", "piece", *[F.expr(f"bit_xor(sum{k})").over(before).alias(f"sum{k}") for k in range(2)]).where("piece > 0")
    names = [F.expr(f"bit_xor(turn{k})").over(here).alias(f"name{k}") for k in range(2)]
    summed = steps.select("*", *names).join(earlier, ["conv_id", "piece"], "left")
    name = [F.col(f"name{k}").bitwiseXOR(F.coalesce(f"sum{k}", F.lit(0))) for k in range(2)]
    return summed.select("conv_id", F.col("place").alias("depth"), "size", F.struct(*name).alias("name"),
                         F.struct(*[n.bitwiseXOR(F.col(f"turn{k}")) for k, n in enumerate(name)]).alias("parent"))


def prefix_trie(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tree of shared openings, and where each conversation ends in it.

    ``turns`` have a ``conv_id``, a ``place`` from 1 without gaps, a ``role`` and a
    ``text``, null or not; a conversation without turns is one row without a place.
    A null role or text is an empty one. No conversations give no nodes.

    A node has the smallest ``conv_id`` that starts with it and its ``depth`` in turns,
    which name it; ``parent_conv_id`` (null for the root, which has no turns), ``n_convs``
    that start with it, ``n_children``, ``n_leaves`` in its subtree, and ``saved``: the
    characters of its subtree that need not be stored again if each node is stored once.
    The second table has each ``end``, a conversation, beside ``conv_id`` and ``depth``.
    """
    spark, path = turns.sparkSession, job_root(turns.sparkSession, "prefix-trie")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    root = F.struct(F.lit(0).cast("long").alias("name0"), F.lit(0).cast("long").alias("name1"))
    opened = _openings(turns)
    none = turns.where("place is null or place = 1").select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"), root.alias("name"), root.alias("parent"))
    openings = stored(opened.select("conv_id", F.col("depth").cast("long").alias("depth"), "size", "name", "parent").unionAll(none), "openings")
    found = openings.groupBy("depth", "name").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("size").alias("size"), F.first("parent").alias("parent"))
    # Numbers by conversation keep the tour's neighbours near each other.
    nodes = stored(numbered(found.withColumn("all", F.lit(0)), [F.col("conv_id"), F.col("depth")], f"{path}/sorted", within=["all"])
                   .select(F.col("at").alias("node"), "conv_id", "depth", "name", "parent", "n_convs", "size"), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"), F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id"))
    linked = stored(nodes.where("depth > 0").join(parents, ["depth", "parent"]).select("node", "parent_node", "parent_conv_id"), "linked")
    siblings = stored(numbered(linked, [F.col("parent_node"), F.col("node")], f"{path}/siblings", within=["parent_node"]), "children")

    # Arc 2n enters node n, and arc 2n + 1 leaves it.
    first = siblings.where("at = 0").select(F.col("parent_node").alias("node"), F.col("node").alias("first_child"), F.col("total").alias("n_children"))
    following = siblings.select("parent_node", (F.col("at") - 1).alias("at"), F.col("node").alias("sibling"))
    after = siblings.join(following, ["parent_node", "at"], "left").select(
        "node", "parent_conv_id", F.coalesce(F.col("sibling") * 2, F.col("parent_node") * 2 + 1).alias("after"))
    tree = stored(nodes.join(first, "node", "left").join(after, "node", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "first_child", "after",
        ((F.col("n_convs") - 1) * F.col("size")).alias("own")), "tree")
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    arcs = tree.select(F.inline(F.array(F.struct(enter.alias("id"), F.coalesce(F.col("first_child") * 2, leave).alias("next")),
                                        F.struct(leave.alias("id"), F.col("after").alias("next")))))
    tour = rank_list(arcs, f"{path}/tour")

    counted = tour.withColumn("node", F.shiftright("id", 1)).join(tree.select("node", "own", (F.col("n_children") == 0).cast("long").alias("leaf")), "node")
    once = F.col("id") % 2 == 0
    walked = counted.select("node", "place", F.shiftright("place", _PIECE_BITS).alias("piece"), *[F.when(once, F.col(c)).otherwise(0).alias(c) for c in ("own", "leaf")])
    pieces = walked.groupBy("piece").agg(F.sum("own").alias("owns"), F.sum("leaf").alias("leaves"))
    before = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)  # one row for 65536 arcs
    earlier = pieces.select("piece", F.coalesce(F.sum("owns").over(before), F.lit(0)).alias("owns"), F.coalesce(F.sum("leaves").over(before), F.lit(0)).alias("leaves"))
    here = Window.partitionBy("piece").orderBy("place")
    sums = walked.select("*", F.sum("own").over(here).alias("own_sum"), F.sum("leaf").over(here).alias("leaf_sum")).join(earlier, "piece")
    # The sum at the leaving arc less the sum before the entering one.
    subtree = lambda total, value: F.max(total) - F.min(total) + F.max(value)
    below = sums.groupBy("node").agg(subtree(F.col("leaf_sum") + F.col("leaves"), F.col("leaf")).alias("n_leaves"),
                                     subtree(F.col("own_sum") + F.col("owns"), F.col("own")).alias("saved"))
    trie = tree.join(below, "node").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved")

    last = openings.groupBy("conv_id").agg(F.max_by("name", "depth").alias("name"), F.max("depth").alias("depth")).withColumnRenamed("conv_id", "end")
    return trie, last.join(nodes.select("name", "depth", "conv_id"), ["name", "depth"]).select("conv_id", "depth", "end")


def key_digests(rows: DataFrame, group: list[str], key: str) -> DataFrame:
    """SHA-256 (``digest``) of each group's keys, in ascending order and joined by commas.
    Keys are different whole numbers. They are joined in pieces of neighbouring numbers,
    which pass through the digest one after another."""
    pieces = rows.groupBy(*group, F.shiftright(key, _PIECE_BITS).alias("piece")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(key)), lambda x: x.cast("string")), ",").alias("keys"))
    fields = [f.name for f in rows.select(*group).schema]

    def digests(batches):
        now, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                name = [row[c] for c in fields]
                if name != now:
                    if state:
                        done.append((*now, state.hexdigest()))
                    now, state = name, sha256(row["keys"].encode())
                else:
                    state.update(b"," + row["keys"].encode())
            yield table(done)
        yield table([(*now, state.hexdigest())] if state else [])

    def table(done):
        return pa.RecordBatch.from_pylist([dict(zip([*fields, "digest"], d, strict=True)) for d in done], schema)

    out = rows.select(*group, F.lit("").alias("digest")).schema
    schema = pa.schema([(f.name, {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[f.dataType.simpleString()]) for f in out])
    return pieces.repartition(*group).sortWithinPartitions(*group, "piece").mapInArrow(digests, out)
