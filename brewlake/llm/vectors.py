"""Search blocks of stored vectors with streams of query vectors.

A block is read into memory once; the queries sent to it then pass by in Arrow
batches, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def matrix(lists: pa.Array, width: int, kind: type = np.float64) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are filled up with zeros."""
    size = lists.value_lengths().to_numpy()
    out = np.zeros((len(size), max(width, size.max(initial=0))), kind)
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = lists.flatten().to_numpy()
    return out


def finite(vector: str) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    return F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))


def search_blocks(rows: DataFrame, parts: int, index: Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """Answer the queries of each block from its stored rows.

    ``rows`` have a ``block`` and ``is_query``. ``index`` gets the stored rows of one
    block and returns a function from a batch of its queries to their results."""
    def search(batches):
        block, held, answer = None, [], None
        for batch in batches:
            blocks, queries = batch["block"].to_numpy(), batch["is_query"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((blocks[1:] != blocks[:-1]) | (queries[1:] != queries[:-1])) + 1
            for first, last in pairwise([0, *edges.tolist(), len(blocks)]):
                if first == last:
                    continue
                if blocks[first] != block:
                    block, held, answer = blocks[first], [], None
                part = batch.slice(first, last - first)
                if not queries[first]:
                    held.append(part)
                elif held:
                    answer = answer or index(pa.Table.from_batches(held).combine_chunks())
                    yield answer(part)
    return rows.repartition(parts, "block").sortWithinPartitions("block", "is_query").mapInArrow(search, schema)
