"""Remove long byte strings that occur more than once in a corpus.

Strings are compared by fingerprints, in two rounds. Each full-length window picks one
short string inside it, the smallest by name (a 64-bit hash); equal windows pick equal
strings. A run of neighbouring windows that pick the same one is a single row, and
Spark drops the runs whose picked string is unique. Where all of a run's surroundings
are repeated too, the whole run is decided at once; only runs at the ends of repeats
are compared window by window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, functions as F

from brewlake.llm.text import BYTE_VALUES, Block, blocks, mix, power_tables
from brewlake.session import job_root

_PASS_BYTES = 1 << 18
#: Windows compared by one task in the last round, on average.
_WINDOWS_PER_TASK = 1_500_000


def _sums(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Running sums that give the hash of any stretch of bytes."""
    powers, inverse = power_tables(len(block.data) + 1)
    values = BYTE_VALUES[block.data]
    values *= powers[: len(values)]
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)]), inverse


def _names(sums, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    total, inverse = sums
    first = inverse[: len(total)][start]
    return mix((total[end] - total[start]) * first)


def _window_runs(block: Block, length: int, short: int):
    """Runs of windows with the same picked string: text, first window (from the
    start of the block), number of windows, name of the picked string, name of the
    whole stretch."""
    n = len(block.data)
    if n < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    sums = _sums(block)
    names = _names(sums, slice(0, n - short + 1), slice(short, None))
    # The low bits hold the place, so that the smallest value is the leftmost smallest name.
    bits = np.uint64(n.bit_length())
    low = (names >> bits << bits) | np.arange(len(names), dtype=np.uint64)
    width, span = length - short + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[: len(low) - (width - span)], low[width - span :])
    picked = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    size = np.diff(block.bounds)
    doc = np.repeat(np.arange(len(size)), size)[: len(picked)]
    whole = np.arange(len(picked)) + length <= block.bounds[1:][doc]
    new = (picked[1:] != picked[:-1]) | (doc[1:] != doc[:-1]) | (whole[1:] != whole[:-1])
    edges = np.concatenate([[0], np.flatnonzero(new) + 1, [len(picked)]])
    keep = whole[edges[:-1]]
    start, end = edges[:-1][keep], edges[1:][keep]
    return doc[start], start, end - start, names[picked[start]], _names(sums, start, end - 1 + length)


def _find_runs(length: int, short: int):
    def find(batches):
        for batch in batches:
            rows = batch["row"].to_numpy()
            for block in blocks(batch["text"], _PASS_BYTES):
                doc, start, windows, name, stretch = _window_runs(block, length, short)
                yield pa.record_batch({"row": rows[block.first + doc], "start": start - block.bounds[doc], "windows": windows,
                                       "name": name.view(np.int64), "stretch": stretch.view(np.int64)})
    return find


def _name_windows(length: int, parts: int):
    """Names of all windows of the given runs, dealt into ``parts`` by name. Where a
    batch repeats a name itself, its other windows are settled and travel on their own."""
    def name(batches):
        for batch in batches:
            rows, lists = batch["row"].to_numpy(), batch["runs"]
            runs = lists.flatten()
            start, windows, copies = (runs.field(k).to_numpy() for k in range(3))
            edges = np.concatenate([[0], np.cumsum(np.diff(lists.offsets.to_numpy()))])
            found = []
            for block in blocks(batch["text"], _PASS_BYTES):
                last = block.first + len(block.bounds) - 1
                own = slice(edges[block.first], edges[last])
                doc = np.repeat(np.arange(block.first, last), np.diff(edges[block.first : last + 1]))
                size = windows[own]
                at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start[own], size)
                doc = np.repeat(doc, size)
                first = at + block.bounds[doc - block.first]
                found.append((_names(_sums(block), first, first + length), rows[doc], at, np.repeat(copies[own], size)))
            if not found:
                continue
            names, row, at, copies_of = map(np.concatenate, zip(*found, strict=True))
            _, lead, which = np.unique(names, return_index=True, return_inverse=True)
            total = np.minimum(np.bincount(which, copies_of, len(lead)), 2).astype(np.int8)[which]
            settled = np.ones(len(names), bool)
            settled[lead] = False
            settled &= total > 1
            names = np.where(settled, mix(row.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + at.astype(np.uint64)), names)
            part = (names % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((at, row, part))
            cut = np.searchsorted(part[order], np.arange(parts + 1)).astype(np.int32)
            column = lambda values: pa.ListArray.from_arrays(pa.array(cut), pa.array(values[order]))
            yield pa.record_batch({"part": np.arange(parts, dtype=np.int32), "names": column(names.view(np.int64)), "rows": column(row),
                                   "starts": column(at.astype(np.int64)), "copies": column(total)})
    return name


def _repeated_windows(group: pa.Table) -> pa.Table:
    """The windows of one part whose name occurs more than once, joined into runs."""
    names, rows, starts, copies = (group[c].combine_chunks().flatten().to_numpy() for c in ("names", "rows", "starts", "copies"))
    _, which = np.unique(names, return_inverse=True)
    keep = np.bincount(which, copies)[which] > 1 if len(which) else np.zeros(0, bool)
    return pa.table({"row": rows[keep], "start": starts[keep], "windows": np.ones(keep.sum(), np.int64)})


def _cutter(length: int, words: int):
    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        data = texts.cast(pa.large_binary()).fill_null(b"")
        out = []
        for text, runs in zip(data, found, strict=True):
            text, removed, spans = text.as_py(), 0, 0
            if runs.is_valid and len(runs):
                start, windows = (runs.values.field(k).to_numpy() for k in range(2))
                order = np.argsort(start)
                start, end = start[order], (start + windows + length - 1)[order]
                reach = np.maximum.accumulate(end)
                first = np.concatenate([[True], start[1:] > reach[:-1]])
                begins, ends = start[first], reach[np.append(first[1:], True)]
                if words:
                    enough = np.array([len(text[a:b].split()) >= words for a, b in zip(begins.tolist(), ends.tolist(), strict=True)])
                    begins, ends = begins[enough], ends[enough]
                removed, spans = int((ends - begins).sum()), len(begins)
                kept = b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(text)], strict=True))
                out.append((kept, len(text), removed, spans))
            else:
                out.append((text, len(text), 0, 0))
        kept, *counts = zip(*out, strict=True) if out else ((), (), (), ())
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *[pa.array(c, pa.int64()) for c in counts]],
                                          ["kept", "n_bytes", "n_removed", "n_spans"])

    return cut.asNondeterministic()


def file_place(docs: DataFrame) -> Column | None:
    """A number for each row of a stored Parquet table, from its file and its place there.
    It stays the same however Spark splits the files, which changes with the number of
    cores. None where the rows do not come straight from such files. Not for rows that a
    join or an explode has multiplied: they would share a number."""
    # The sum stays below 2^63.
    place = F.shiftrightunsigned(F.xxhash64("_metadata.file_path"), 2) + F.col("_metadata.row_index")
    try:
        docs.select(place).schema
    except AnalysisException:
        return None
    return place


def remove_repeats(docs: DataFrame, *, length: int = 400, words: int = 0, picked: int = 0, text: str = "text",
                   place: Column | None = None) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts
    anywhere else, in the same text or another. All occurrences go, the first too. A
    stretch of such bytes that has fewer than ``words`` words stays. ``picked`` is the
    length of the strings compared first, half of ``length`` unless given: shorter ones
    are fewer, but more of them repeat by chance. It does not change the result.

    Returns each row as struct ``row`` beside struct ``cut``: the ``kept`` bytes
    (which may end inside a character), ``n_bytes``, ``n_removed`` and ``n_spans``.
    Null and empty texts have no bytes; texts shorter than ``length`` stay whole;
    repeated rows are copies of each other. ``docs`` is read several times if ``place``
    tells its rows apart: a different whole number for each, the same on every read, as
    ``file_place`` gives. Otherwise its rows are numbered and stored first.
    """
    spark = docs.sparkSession
    root = job_root(spark, "repeats")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    numbered = docs.select((F.monotonically_increasing_id() if place is None else place).alias("row"), F.struct("*").alias("whole"))
    if place is None:
        numbered = stored(numbered, "numbered")
    texts = numbered.select("row", F.col(f"whole.{text}").alias("text"))
    runs = texts.where(F.octet_length("text") >= length).mapInArrow(
        _find_runs(length, picked or length // 2), "row long, start long, windows long, name long, stretch long")
    # First round: picked strings. A name with different stretches around it is mixed.
    names = stored(runs.groupBy("name").agg(
        F.count("*").alias("n"), (F.min("stretch") != F.max("stretch")).alias("mixed")).where("n > 1").select("name", "mixed"), "names")
    repeated = stored(runs.join(names, "name").select("row", "start", "windows", "stretch", "mixed"), "repeated")
    # Second round, for runs in mixed surroundings: whole stretches first, then single windows.
    stretches = stored(repeated.where("mixed").groupBy("stretch").agg(
        F.count("*").alias("n"), F.min_by(F.struct("row", "start", "windows"), F.struct("row", "start")).alias("one")), "stretches")
    # Stored on its own, so that Spark can split the rows of a very common stretch among tasks.
    common = stored(repeated.where("mixed").join(stretches.where("n > 1").select("stretch"), "stretch").select("row", "start", "windows"), "common")
    decided = repeated.where("not mixed").select("row", "start", "windows").unionAll(common)
    open_windows = stretches.agg(F.sum("one.windows")).first()[0] or 0
    parts = open_windows // _WINDOWS_PER_TASK + 8
    wanted = stretches.groupBy("one.row").agg(F.collect_list(F.struct(
        "one.start", "one.windows", F.least("n", F.lit(2)).cast("tinyint").alias("copies"))).alias("runs"))
    windows = (texts.join(wanted, "row").select("row", "text", "runs")
               .mapInArrow(_name_windows(length, parts), "part int, names array<long>, rows array<long>, starts array<long>, copies array<tinyint>")
               .repartition(parts, "part").groupBy("part").applyInArrow(_repeated_windows, "row long, start long, windows long"))
    found = decided.unionAll(windows).groupBy("row").agg(F.collect_list(F.struct("start", "windows")).alias("found"))
    return numbered.join(found, "row", "left").select(
        F.col("whole").alias("row"), _cutter(length, words)(F.col(f"whole.{text}"), F.col("found")).alias("cut"))


def repeats_report(spark, root: str) -> DataFrame:
    """What is cut from each stored document, with a digest of what is kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, place=file_place(docs)).select("row.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans",
                                       F.sha2("cut.kept", 256).alias("kept_sha256"))
