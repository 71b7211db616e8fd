"""Near-duplicate documents by DartMinHash signatures and banded joining.

A text is the set of its runs of five words. For its signature, darts are thrown
at the regions of its elements: an element of weight w has w cells, and hashes fix
which darts hit a cell, at what rank and for which coordinate. Each coordinate keeps
the dart of lowest rank. Two texts agree in a coordinate with the probability of
their weighted Jaccard similarity, and a long text needs few hashes for each element.

Texts that agree in all coordinates of a band share a bucket. No bucket is expanded
into pairs: its members are compared with one hub, the member that most texts agree
with, which is the original in a group of altered copies. Members that no chain of
links joins to the hub then meet all texts that share a bucket of this hub, block by
block: a task counts the common elements of all texts of two blocks at once, as a
product of matrices, and returns a link or less for each text. Two texts meet once for
each hub, however many buckets they share. Every comparison is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from brewlake.llm.text import WORD_BYTES, blocks, mix, shingles, split_words
from brewlake.session import job_root

#: A pair of similarity 0.8 shares no band with a probability of 3 in a million.
BANDS, BAND_ROWS = 24, 4
_COORDINATES = BANDS * BAND_ROWS
#: Darts for each text in the first throw: enough to fill nearly all coordinates.
_DARTS = 6.5 * _COORDINATES
#: Texts meet in blocks of about so many bytes; a text counts as a kilobyte more than it has.
_BLOCK_BYTES = 1 << 20
#: Columns of the matrices that common elements are counted with.
_COLUMNS = 4096
_PRIME = np.uint64(0x9E3779B97F4A7C15)
#: Cumulative Poisson(1) probabilities: how many darts hit one cell for each unit of rank.
_POISSON = np.cumsum([np.exp(-1.0) / np.prod(np.arange(1.0, k + 1)) for k in range(12)])


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) * 2.0**-53


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Signatures ``[n, coordinate]`` of ``n`` weighted sets; ``owner`` is the set of
    each (element, weight). Sets without weight keep a signature of zeros."""
    cells = np.ceil(weights).astype(np.int64)
    which = np.repeat(np.arange(len(elements)), cells)
    copy = np.arange(len(which)) - np.repeat(np.cumsum(cells) - cells, cells)
    cell = mix(elements[which] + copy.astype(np.uint64) * _PRIME)
    room = np.minimum(weights[which] - copy, 1.0)  # the last cell may be a part of one
    owner = owner[which]
    total = np.bincount(owner, room, n)
    rank = np.full(n * _COORDINATES, np.inf)
    signature = np.zeros(n * _COORDINATES, np.uint64)
    low, high = np.zeros(n, np.int64), np.ceil(_DARTS / np.maximum(total, 1e-9)).astype(np.int64)
    todo = total > 0
    while todo.any():
        live = np.flatnonzero(todo[owner])
        depth = (high - low)[owner[live]]
        cell_at = np.repeat(live, depth)
        level = np.arange(len(cell_at)) - np.repeat(np.cumsum(depth) - depth, depth) + low[owner[cell_at]]
        region = mix(cell[cell_at] ^ (level.astype(np.uint64) * _PRIME + np.uint64(1)))
        hits = np.searchsorted(_POISSON, _unit(region), "right")
        hit_at = np.repeat(np.arange(len(region)), hits)
        number = np.arange(len(hit_at)) - np.repeat(np.cumsum(hits) - hits, hits)
        dart = mix(region[hit_at] + (number.astype(np.uint64) + np.uint64(1)) * _PRIME)
        inside = _unit(mix(dart + np.uint64(7))) < room[cell_at[hit_at]]
        hit_at, dart = hit_at[inside], dart[inside]
        place = owner[cell_at[hit_at]] * _COORDINATES + (dart % np.uint64(_COORDINATES)).astype(np.int64)
        at = level[hit_at] + _unit(mix(dart))
        np.minimum.at(rank, place, at)
        first = at == rank[place]
        signature[place[first]] = dart[first]
        todo &= np.isinf(rank.reshape(n, -1)).any(1)
        low, high = high, 2 * high
    return signature.reshape(n, _COORDINATES)


def _sets(texts: pa.Array, size: int):
    """Per block: the different shingles of each text, and the texts they belong to."""
    for block in blocks(texts, 1 << 20):
        found, doc = shingles(split_words(block, WORD_BYTES), size)
        order = np.lexsort((found, doc))
        found, doc = found[order], doc[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
        yield block.first, len(block.bounds) - 1, found[new], doc[new]


def _sign(size: int):
    def sign(batches):
        for batch in batches:
            rows = batch["row"].to_numpy()
            for first, n, elements, doc in _sets(batch["text"], size):
                count = np.bincount(doc, minlength=n)
                signature = dart_signatures(elements, np.ones(len(elements)), doc, n)
                bands = signature.reshape(n, BANDS, BAND_ROWS) * _PRIME ** np.arange(1, BAND_ROWS + 1, dtype=np.uint64)
                bands = mix(bands.sum(2) + np.arange(BANDS, dtype=np.uint64))
                keep = np.flatnonzero(count)
                edges = np.cumsum(count) - count
                prints = [np.add.reduceat(mix(elements + np.uint64(k)), edges[keep]) if len(keep) else elements for k in (1, 2)]
                lists = pa.FixedSizeListArray.from_arrays(pa.array(bands[keep].view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
                yield pa.record_batch({"row": rows[first + keep], "print": prints[0].view(np.int64), "print_2": prints[1].view(np.int64), "bands": lists})
    return sign


def _similarity(size: int):
    @F.arrow_udf("double")
    def similarity(one: pa.Array, other: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for k in range(0, len(one), 500):
            sides = []
            for texts in (one.slice(k, 500), other.slice(k, 500)):
                parts = [(elements, doc + first) for first, _, elements, doc in _sets(texts, size)]
                sides.append([np.concatenate(x) for x in zip(*parts, strict=True)])
            n = len(one.slice(k, 500))
            sizes = [np.bincount(doc, minlength=n) for _, doc in sides]
            element = np.concatenate([elements for elements, _ in sides])
            doc = np.concatenate([doc for _, doc in sides])
            order = np.lexsort((element, doc))
            element, doc = element[order], doc[order]
            both = np.bincount(doc[1:][(element[1:] == element[:-1]) & (doc[1:] == doc[:-1])], minlength=n)
            out.append(both / np.maximum(sizes[0] + sizes[1] - both, 1))
        return pa.array(np.concatenate(out))

    return similarity.asNondeterministic()


def _meet(size: int, similarity: float):
    def meet(group: pa.Table) -> pa.Table:
        """Compare the waiting texts of a group with all its texts. Returns each text
        that links join to one of a smaller row, with the smallest such row."""
        rows, at = np.unique(group["row"].to_numpy(), return_index=True)
        waits = np.searchsorted(rows, np.unique(group["row"].to_numpy()[group["waits"].to_numpy()]))
        parts = [(elements, doc + first) for first, _, elements, doc in _sets(group["text"].combine_chunks().take(pa.array(at)), size)]
        element, doc = (np.concatenate(x) for x in zip(*parts, strict=True))
        total = np.bincount(doc, minlength=len(rows))
        _, column, count = np.unique(element, return_inverse=True, return_counts=True)
        # Elements of one text only are common to none; the others get the first columns.
        column = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[column]
        order = np.argsort(column)
        column, doc = column[order], doc[order]
        both = np.zeros((len(waits), len(rows)))
        for low in range(0, int(column[-1]) + 1, _COLUMNS):
            part = slice(*np.searchsorted(column, [low, low + _COLUMNS]))
            holds = np.zeros((len(rows), _COLUMNS), np.float32)
            holds[doc[part], column[part] - low] = 1
            both += holds[waits] @ holds.T
        alike = both / (total[waits][:, None] + total - both) >= similarity
        alike[np.arange(len(waits)), waits] = True
        root, before = rows, None
        while before is None or (root != before).any():
            before, lowest = root, np.where(alike, root, rows[-1]).min(1)
            root = np.minimum(root, np.where(alike, lowest[:, None], rows[-1]).min(0))
        moved = root < rows
        return pa.table({"a": rows[moved], "b": root[moved]})

    return meet


def connected(links: DataFrame, store) -> DataFrame:
    """The smallest node that each node of ``links (a, b)`` is connected with, as
    ``(node, root)``. Stars are drawn around small neighbours, in turns towards larger
    and smaller nodes, until nothing changes: in about as many rounds as the logarithm
    of the longest chain."""
    edges, before = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()), None
    while True:
        # Larger neighbours move to the smallest neighbour.
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = store(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")))
        edges = store(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        # Smaller neighbours, and the node itself, move to the smallest of them.
        lowest = store(edges.groupBy("a").agg(F.min("b").alias("low")))
        moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = store(moved.unionAll(lowest.select("a", F.col("low").alias("b"))).where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _meetings(members: DataFrame) -> DataFrame:
    """Deal ``members (hub, row, size, waits)`` out to groups ``(hub, i, j)``: block i of
    those that wait meets block j of all that share a bucket with the hub."""
    blocks = lambda size: F.ceil(F.sum(size) / _BLOCK_BYTES)
    hubs = members.groupBy("hub").agg(
        blocks(F.when(F.col("waits"), F.col("size"))).alias("n_i"), blocks("size").alias("n_j")).where("n_i > 0")
    dealt = members.join(hubs, "hub")
    block = lambda n: F.pmod(F.xxhash64("row"), F.col(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    return dealt.where("waits").select("hub", "row", "waits", block("n_i").alias("i"), each("n_j").alias("j")).unionAll(
        dealt.select("hub", "row", F.lit(False).alias("waits"), each("n_i").alias("i"), block("n_j").alias("j")))


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group texts whose sets of ``words``-word runs have a Jaccard similarity of
    ``similarity`` or more, directly or through others.

    Returns each row as struct ``row`` with ``class_id``, the key of the group's
    first row, and ``first``: whether this row is it. A text of fewer words is one
    run. Null texts and texts without words are alike to none. Repeated rows are
    copies. ``docs`` is read several times and its rows must come in the same order
    each time, as those of a stored table do.
    """
    spark = docs.sparkSession
    root, made = job_root(spark, "near-duplicates"), []

    def store(rows: DataFrame) -> DataFrame:
        made.append(f"{root}/{len(made)}")
        rows.write.parquet(made[-1])
        return spark.read.schema(rows.schema).parquet(made[-1])

    numbered = docs.select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row"))
    texts = numbered.select(F.col("id").alias("row"), F.col(f"row.{text}").alias("text"))
    signed = store(texts.mapInArrow(_sign(words), "row long, print long, print_2 long, bands array<long>"))
    # Texts with the same set are one node: the first of them.
    nodes = store(signed.groupBy("print", "print_2").agg(F.min("row").alias("node")))
    banded = signed.join(nodes.select(F.col("node").alias("row")), "row").select("row", F.explode("bands").alias("band"))
    shared = store(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"))
    members = store(banded.join(shared, "band"))
    known = store(members.groupBy("row").agg(F.sum("n").alias("known")))
    needed = store(texts.join(known, "row").withColumn("size", F.octet_length("text") + 1000))
    hubs = store(members.join(known, "row").groupBy("band").agg(F.max_by("row", F.struct("known", "row")).alias("hub")))
    pairs = store(members.select("band", "row", "n").join(hubs, "band").where("row != hub"))
    one, other = needed.select("row", F.col("text").alias("one")), needed.select(F.col("row").alias("hub"), F.col("text").alias("other"))
    judged = store(pairs.select("row", "hub").distinct().join(one, "row").join(other, "hub")
                   .select("row", "hub", (_similarity(words)("one", "other") >= similarity).alias("alike")))
    groups = connected(judged.where("alike").select(F.col("row").alias("a"), F.col("hub").alias("b")), store)
    # Who is not in one group with the hub of a bucket of three or more waits for the hub's other texts.
    of = lambda name: groups.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
    apart = F.coalesce("row_root", "row") != F.coalesce("hub_root", "hub")
    met = (pairs.where("n > 2").select("row", "hub").distinct().join(of("row"), "row", "left").join(of("hub"), "hub", "left")
           .join(needed.select("row", "size"), "row").select("hub", "row", "size", apart.alias("waits")))
    found = store(_meetings(store(met)).join(needed.select("row", "text"), "row").groupBy("hub", "i", "j")
                  .applyInArrow(_meet(words, similarity), "a long, b long"))
    if not found.isEmpty():
        groups = connected(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(found), store)
    classes = signed.join(nodes, ["print", "print_2"]).select("row", "node")
    classes = classes.join(groups, "node", "left").select("row", F.coalesce("root", "node").alias("node"))
    names = numbered.select(F.col("id").alias("node"), F.col(f"row.{key}").alias("class_id"))
    classes = classes.join(names, "node").select(F.col("row").alias("id"), "class_id", (F.col("row") == F.col("node")).alias("first"))
    return numbered.join(classes, "id", "left").select(
        "row", F.when(F.col("first").isNull(), F.col(f"row.{key}")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("first", F.lit(True)).alias("first"))


def keep_first(docs: DataFrame, **options) -> DataFrame:
    """One row of each group of near-duplicates, unchanged."""
    return near_duplicates(docs, **options).where("first").select("row.*")


def duplicate_classes(spark, root: str) -> DataFrame:
    """The near-duplicate class of every stored document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select("row.doc_id", "class_id", "first")
