"""Find benchmark text inside training documents with word suffix arrays.

Documents are handled in shards. Each shard sorts the suffixes of its word
sequence into a suffix array, and every suffix of every benchmark text is
looked up there by binary search. A suffix that shares a whole window of words
with the shard is then followed word by word to its longest verbatim match.

The benchmark is sent out in blocks of at most ``BLOCK_WORDS`` words (about
32 MB each), one pass over the shards per block, so its size has no limit. No
document ever leaves its shard: nothing is shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from brewlake.llm.text import WORD_BYTES, Block, blocks, split_words

BLOCK_WORDS = 4_000_000
_FOUND = "n_words long, n_hit long, hit_runs array<int>, items array<string>, longest_words int, longest_at int, longest_item string"
_FILTER_BITS = 20


class Passages(NamedTuple):
    """Benchmark windows in search order. ``keys`` holds the words of each
    different window; ``owner`` lists (window, item) pairs by window; ``words``
    and ``at`` give one suffix per pair for the longest match."""

    keys: np.ndarray
    size: np.ndarray
    owner_from: np.ndarray
    owner_item: np.ndarray
    owner_at: np.ndarray
    words: np.ndarray
    names: list[str]
    pairs: np.ndarray
    singles: np.ndarray


def _slot(first: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
    mixed = first if second is None else first * np.uint64(3) + second
    return (mixed >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def _as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word hashes as byte strings that compare in the same order."""
    width = rows.shape[1]
    return np.ascontiguousarray(rows.astype(">u8")).view(f"S{8 * width}").ravel()


def _passages(ids: list[str], texts: list[str], window: int) -> Passages | None:
    rows, size, item, at, words, base = [], [], [], [], [], 0
    for block in blocks(pa.array(texts, pa.large_string())):
        split = split_words(block, WORD_BYTES)
        edges = np.concatenate([[0], np.cumsum(split.per_doc)])
        for k, (lo, hi) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            own = split.hashes[lo:hi]
            if not len(own):
                continue
            length = min(window, len(own))
            grams = np.zeros((len(own) - length + 1, window), np.uint64)
            grams[:, :length] = np.lib.stride_tricks.sliding_window_view(own, length)
            rows.append(grams)
            size.append(np.full(len(grams), length))
            item.append(np.full(len(grams), block.first + k))
            at.append(base + np.arange(len(grams)))
            words.append(np.concatenate([own, np.zeros(1, np.uint64)]))
            base += len(own) + 1
    if not rows:
        return None
    grams, size, item, at = map(np.concatenate, (rows, size, item, at))
    keys, first, which = np.unique(_as_keys(grams), return_index=True, return_inverse=True)
    order = np.argsort(which, kind="stable")
    pairs = np.zeros(1 << _FILTER_BITS, bool)
    singles = np.zeros(1 << _FILTER_BITS, bool)
    pairs[_slot(grams[size > 1, 0], grams[size > 1, 1])] = True
    singles[_slot(grams[size == 1, 0])] = True
    return Passages(keys, size[first], np.searchsorted(which[order], np.arange(len(keys) + 1)), item[order], at[order],
                    np.concatenate(words), ids, pairs, singles)


def _expand(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges [lo, hi): the number of the range and each value in it."""
    count = hi - lo
    which = np.repeat(np.arange(len(lo)), count)
    return which, np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + lo[which]


def _search(block: Block, want: Passages, window: int):
    """Look the passages up in one shard: number of words per text, a hit mask
    over all words, (text, item) pairs, and the longest match per text."""
    split = split_words(block, WORD_BYTES)
    n_docs = len(split.per_doc)
    # A zero after each text keeps matches from running into the next one.
    place = np.arange(len(split.hashes)) + split.doc
    stream = np.zeros(len(split.hashes) + n_docs + window + 1, np.uint64)
    stream[place] = split.hashes
    suffix = place[want.pairs[_slot(stream[place], stream[place + 1])] | want.singles[_slot(stream[place])]]
    mask = np.zeros(len(stream) + 1, np.int64)
    best = np.zeros((3, n_docs), np.int64)
    found = np.zeros((0, 2), np.int64)
    if len(suffix):
        keys = _as_keys(stream[suffix[:, None] + np.arange(window)])
        order = np.argsort(keys, kind="stable")
        keys, suffix = keys[order], suffix[order]
        lo = np.searchsorted(keys, want.keys, "left")
        hi = np.searchsorted(keys, want.keys, "right")
        for i in np.flatnonzero(want.size < window):  # a short passage is a prefix of the suffixes it occurs in
            prefix = want.keys[i].ljust(8 * window, b"\0")[: 8 * want.size[i]]
            lo[i] = np.searchsorted(keys, np.bytes_(prefix), "left")
            hi[i] = np.searchsorted(keys, np.bytes_(prefix.ljust(8 * window, b"\xff")), "right")
        which, at = _expand(lo, hi)
        start = suffix[at]
        np.add.at(mask, start, 1)
        np.add.at(mask, start + want.size[which], -1)
        doc_of = np.repeat(np.arange(n_docs), split.per_doc + 1)
        pair, owner = _expand(want.owner_from[which], want.owner_from[which + 1])
        doc, item, start = doc_of[start[pair]], want.owner_item[owner], start[pair]
        found = np.unique(np.stack([doc, item], 1), axis=0) if len(doc) else found
        length, mine = want.size[which[pair]].copy(), want.owner_at[owner]
        alive = np.arange(len(start))
        while len(alive):
            one, other = stream[start[alive] + length[alive]], want.words[mine[alive] + length[alive]]
            alive = alive[(one == other) & (one != 0)]
            length[alive] += 1
        order = np.lexsort((item, start, -length, doc))
        lead = order[np.unique(doc[order], return_index=True)[1]]
        first_word = np.concatenate([[0], np.cumsum(split.per_doc + 1)])
        best[:, doc[lead]] = length[lead], start[lead] - first_word[doc[lead]], item[lead]
    return split.per_doc, np.cumsum(mask)[place] > 0, found, best


def _runs(hit: np.ndarray) -> list[int]:
    """Begin and end of each run of hit words, flattened."""
    return np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).tolist()


def _finder(sent, window: int):
    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array, before: pa.Array) -> pa.Array:
        want = sent.value
        out = []
        for block in blocks(texts):
            per_doc, hit, found, best = _search(block, want, window)
            edges = np.concatenate([[0], np.cumsum(per_doc)])
            span = np.searchsorted(found[:, 0], np.arange(len(per_doc) + 1))
            for k, n in enumerate(per_doc.tolist()):
                old = before[block.first + k].as_py()
                own, items = hit[edges[k] : edges[k + 1]], {want.names[i] for i in found[span[k] : span[k + 1], 1]}
                longest = best[:, k].tolist()
                row = {"n_words": n, "n_hit": int(own.sum()), "hit_runs": _runs(own) if items else [], "items": sorted(items),
                       "longest_words": longest[0], "longest_at": longest[1] if items else None,
                       "longest_item": want.names[longest[2]] if items else None}
                if old and old["items"]:
                    own = own.copy()
                    for a, b in zip(old["hit_runs"][::2], old["hit_runs"][1::2], strict=True):
                        own[a:b] = True
                    row |= {"n_hit": int(own.sum()), "hit_runs": _runs(own), "items": sorted(items | set(old["items"]))}
                    if old["longest_words"] >= row["longest_words"]:
                        row |= {c: old[c] for c in ("longest_words", "longest_at", "longest_item")}
                out.append(row)
        kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("hit_runs", pa.list_(pa.int32())), ("items", pa.list_(pa.string())),
                          ("longest_words", pa.int32()), ("longest_at", pa.int32()), ("longest_item", pa.string())])
        return pa.array(out, kind)

    return find.asNondeterministic()  # keeps Spark from running it once more inside a filter


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, *, window: int = 13, text: str = "text",
                      item: str = "item_id", item_text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each row of ``docs`` as struct ``row`` beside struct ``found``: number of
    words, of hit words, runs of words inside benchmark windows (``[begin, end, ...]``), the
    items whose windows occur, and the longest verbatim match with its place.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. A benchmark text of fewer than ``window`` words is one window. Null
    and empty texts have no words and match nothing, as does an empty benchmark.
    Repeated rows are judged one by one; an item without an id counts as ``""``.
    """
    spark = docs.sparkSession
    out = docs.select(F.struct("*").alias("row"), F.lit(None).cast(f"struct<{_FOUND.replace(' ', ':').replace(',:', ',')}>").alias("found"))
    ids, texts, size, sent = [], [], 0, 0
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), F.coalesce(item_text, F.lit("")))

    def search(out):
        want = _passages(ids, texts, window)
        if want is None:
            want = Passages(np.zeros(0, f"S{8 * window}"), np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64),
                            np.zeros(0, np.int64), np.zeros(1, np.uint64), [], *np.zeros((2, 1 << _FILTER_BITS), bool))
        find = _finder(spark.sparkContext.broadcast(want), window)
        return out.select("row", find(F.col(f"row.{text}"), "found").alias("found"))

    for name, passage in rows.toLocalIterator():
        ids.append(name)
        texts.append(passage)
        size += len(passage) // 2 + 1
        if size >= block_words:
            out, ids, texts, size, sent = search(out), [], [], 0, sent + 1
    return search(out) if ids or not sent else out


def contamination(docs: DataFrame, benchmark: DataFrame, *, one_in: int = 20, **options) -> DataFrame:
    """``benchmark_matches`` with ``contaminated``: some word is hit, and at
    least one in ``one_in`` words is."""
    hit = F.col("found.n_hit")
    return benchmark_matches(docs, benchmark, **options).withColumn(
        "contaminated", (hit > 0) & (hit * one_in >= F.col("found.n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    return contamination(docs, benchmark, **options).where(~F.col("contaminated")).select("row.*")


def contamination_report(spark, root: str) -> DataFrame:
    """Contamination of the stored ``documents`` by the stored ``benchmark``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "row.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
        "found.longest_words", "found.longest_at", "found.longest_item")
