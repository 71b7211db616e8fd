"""A Merkle manifest of a dataset: one digest for all rows, and proofs for single rows.

Rows are leaves; every eight consecutive nodes of a level become one node of the next,
the digest of their digests. Only every third level is stored. A proof needs all levels:
it opens the aligned subtree between two stored levels, works the missing nodes out
again, takes the siblings from them and drops them.

Each value of a grouping column has a tree of its own, and the roots of these trees are
the leaves of a last tree, whose root stands for the dataset.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from brewlake.llm.order import numbered
from brewlake.session import job_root

#: Nodes below one node, as a power of two, and levels from one stored level to the next.
_FAN_BITS, _STEP = 3, 3
_FAN = 1 << _FAN_BITS
_PROOF = ArrayType(StructType().add("before", "string").add("after", "string"))


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value so that no two lists of values read alike: ``-`` for null, else its length
    in bytes, a colon and its text."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def _levels(nodes: list[str], up: int) -> list[list[str]]:
    levels = [nodes]
    for _ in range(up):
        nodes = [sha256("".join(nodes[k : k + _FAN]).encode()).hexdigest() for k in range(0, len(nodes), _FAN)]
        levels.append(nodes)
    return levels


@F.arrow_udf(StringType())
def _top(nodes: pa.Array, up: pa.Array) -> pa.Array:
    return pa.array([_levels(n, k)[-1][0] for n, k in zip(nodes.to_pylist(), up.to_pylist(), strict=True)], pa.string())


@F.arrow_udf(ArrayType(_PROOF))
def _siblings(nodes: pa.Array, up: pa.Array) -> pa.Array:
    """For each node of a subtree, what stands before and after it on every level."""
    out = []
    for leaves, height in zip(nodes.to_pylist(), up.to_pylist(), strict=True):
        levels, proofs = _levels(leaves, height)[:-1], []
        for at in range(len(leaves)):
            proof = []
            for level in levels:
                first = at // _FAN * _FAN
                proof.append({"before": "".join(level[first:at]), "after": "".join(level[at + 1 : first + _FAN])})
                at //= _FAN
            proofs.append(proof)
        out.append(proofs)
    return pa.array(out, pa.list_(pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))))


class Forest:
    """Trees over digests, stored under ``path``, which must be new.

    Each value of ``tree`` has one, null too. Its leaves go by ``order`` (null first),
    then by the digest ``leaf``. The columns ``keep`` are stored with the leaves.
    """

    def __init__(self, leaves: DataFrame, path: str, *, tree: Column, order: str, leaf: str, keep: list[str]):
        self.path, self.spark = path, leaves.sparkSession
        rows = leaves.select(field(tree).alias("tree"), tree.alias("value"), F.col(order).alias("order"), F.col(leaf).alias("node"), F.struct(*keep).alias("row"))
        placed = numbered(rows, [F.col(c).asc_nulls_first() for c in ("value", "order", "node")], f"{path}/sorted", within=["tree"])
        # A tree of n leaves has as many levels above them as n - 1 has octal digits.
        height = F.when(F.col("total") == 1, 0).otherwise(F.length(F.conv((F.col("total") - 1).cast("string"), 10, 8)))
        placed.select("tree", "value", "at", height.alias("height"), "node", "row").write.parquet(f"{path}/level=0")
        self.height = self.level(0).agg(F.coalesce(F.max("height"), F.lit(0))).first()[0]
        for level in range(0, self.height, _STEP):
            self._subtrees(level).select("tree", "value", "at", "height", _top("nodes.node", "up").alias("node")).write.parquet(f"{path}/level={level + _STEP}")

    def level(self, level: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/level={level}")

    def _subtrees(self, level: int) -> DataFrame:
        """The nodes of a stored level below each node of the next one, at most 512."""
        stored = self.level(level).where(F.col("height") > level)
        node = F.struct("at", "node", *["row"] * (level == 0))
        below = stored.groupBy("tree", F.shiftright("at", _FAN_BITS * _STEP).alias("at")).agg(
            F.first("value").alias("value"), F.first("height").alias("height"), F.sort_array(F.collect_list(node)).alias("nodes"))
        return below.withColumn("up", F.least(F.col("height") - level, F.lit(_STEP)))

    def _tops(self, level: int) -> DataFrame:
        """Roots among the nodes of a stored level."""
        return self.level(level).where((F.col("height") <= level) & (F.col("height") > level - _STEP))

    def roots(self) -> DataFrame:
        """``tree``, its ``value`` and its root ``node``."""
        found = [self._tops(level).select("tree", "value", "node") for level in range(0, self.height + _STEP, _STEP)]
        return reduce(DataFrame.unionAll, found)

    def proofs(self, above: DataFrame) -> DataFrame:
        """The kept ``row`` of each leaf with its ``tree`` and ``proof``: its siblings level
        by level, then the ``proof`` that ``above`` has for the ``tree``."""
        known = None
        for level in range(-(-self.height // _STEP) * _STEP, -1, -_STEP):
            row = ["row"] * (level == 0)
            found = self._tops(level).join(above, "tree").select("tree", "at", *row, "proof")
            if known is not None:
                opened = self._subtrees(level).join(known, ["tree", "at"]).select(
                    "tree", "proof", F.explode(F.arrays_zip("nodes", _siblings("nodes.node", "up").alias("siblings"))).alias("leaf"))
                found = found.unionAll(opened.select("tree", "leaf.nodes.at", *[f"leaf.nodes.{c}" for c in row],
                                                     F.concat("leaf.siblings", "proof").alias("proof")))
            known = found
        return known.drop("at")


def audit(rows: DataFrame, fields: list[str], *, tree: str, order: str, received: str) -> DataFrame:
    """Check a received copy of each row against the manifest of the rows.

    ``received`` is a struct of the same ``fields``. A leaf is the digest of a row's
    fields, each null or not. Rows of one ``tree`` value (null first, then by bytes) go by
    ``order``. Returns ``order``, ``leaf``, ``subroot``, ``root``, the ``proof`` of siblings,
    ``folded_root`` (what the received copy leads to) and ``verified`` for each row.
    Repeated rows are leaves of their own; no rows give no result.
    """
    path = job_root(rows.sparkSession, "manifest")
    leaves = rows.select(F.col(order).alias("key"), F.col(tree).cast("string").alias("value"), digest(*[field(F.col(c)) for c in fields]).alias("leaf"),
                         digest(*[field(F.col(received)[c]) for c in fields]).alias("received"))
    forest = Forest(leaves, f"{path}/rows", tree=F.col("value"), order="key", leaf="leaf", keep=["key", "leaf", "received"])
    whole = Forest(forest.roots(), f"{path}/trees", tree=F.lit("all"), order="value", leaf="node", keep=["tree", "node"])
    root = whole.roots().select("tree", F.col("node").alias("root"))
    nothing = root.select("tree", F.array().cast(_PROOF).alias("proof"))
    above = whole.proofs(nothing).join(root, "tree").select("row.tree", F.col("row.node").alias("subroot"), "root", "proof")
    above.write.parquet(f"{path}/above")
    above = rows.sparkSession.read.parquet(f"{path}/above")
    proved = forest.proofs(above.select("tree", "proof")).join(above.drop("proof"), "tree")
    back = folded(F.col("row.received"), F.col("proof"))
    return proved.select(F.col("row.key").alias(order), "row.leaf", "subroot", "root", "proof", back.alias("folded_root")
                         ).withColumn("verified", F.col("folded_root") == F.col("root"))
