"""Vectorised word splitting and hashing over Arrow text columns.

Everything works on the UTF-8 bytes of many texts at once, so that one NumPy
call handles thousands of documents. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = frozenset([0x20, *range(0x09, 0x0E)])
_GROW = np.uint64(0x9E3779B97F4A7C15 | 1)
_BLOCK_BYTES = 2 << 20

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


class Block(NamedTuple):
    """Consecutive texts: their bytes, and where each text starts and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a block in order: hash, text number and first byte."""

    hashes: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    per_doc: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection, so unequal inputs stay unequal)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


#: A random odd value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def byte_table(keep, *, fold_case: bool = True) -> np.ndarray:
    """A 256-entry hash value per byte; 0 for bytes that do not belong to words."""
    table = np.where([bool(keep(b)) for b in range(256)], BYTE_VALUES, np.uint64(0))
    if fold_case:
        table[65:91] = table[97:123]
    return table


#: Letters A-Z in either case, digits, and every character outside ASCII.
WORD_BYTES = byte_table(lambda b: 48 <= b < 58 or 97 <= b < 123 or b >= 128)
#: Everything but blanks and line breaks.
TOKEN_BYTES = byte_table(lambda b: b not in WHITESPACE)


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of one odd number and their inverses modulo 2^64, ``n`` or more: a run
    of values times powers sums to the same hash wherever it starts, once it is
    multiplied by the inverse at its start."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, _BLOCK_BYTES + 1)
        inverse = np.uint64(pow(int(_GROW), -1, 1 << 64))
        ones = np.ones(1, np.uint64)
        _powers = np.multiply.accumulate(np.concatenate([ones, np.full(size - 1, _GROW)]))
        _inverse_powers = np.multiply.accumulate(np.concatenate([ones, np.full(size - 1, inverse)]))
    return _powers, _inverse_powers


def blocks(texts: pa.Array, max_bytes: int = _BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into runs of whole texts of about ``max_bytes``; a
    longer text is a block of its own."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def find_words(block: Block, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the number of words per text. A word is a
    longest run of bytes to which ``kinds`` gives the same value other than 0."""
    if not len(block.data):
        return np.zeros(0, np.int64), np.zeros(len(block.bounds) - 1, np.int64)
    kind = kinds[block.data]
    begins = kind != 0
    begins[1:] &= kind[1:] != kind[:-1]
    heads = block.bounds[:-1][np.diff(block.bounds) > 0]
    begins[heads] = kind[heads] != 0
    start = np.flatnonzero(begins)
    return start, np.diff(np.searchsorted(start, block.bounds))


def split_words(block: Block, table: np.ndarray = WORD_BYTES, kinds: np.ndarray | None = None) -> Words:
    """Split a block into words and hash them; ``table`` gives each byte's value,
    0 for bytes outside words. By default all other bytes are of one kind."""
    start, per_doc = find_words(block, table != 0 if kinds is None else kinds)
    doc = np.repeat(np.arange(len(per_doc)), per_doc)
    if not len(start):
        return Words(np.zeros(0, np.uint64), doc, start, per_doc)
    powers, inverse = power_tables(len(block.data))
    values = table[block.data]
    values *= powers[: len(values)]
    return Words(mix(np.add.reduceat(values, start) * inverse[start]), doc, start, per_doc)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of each run of ``size`` words; a text with fewer
    words, but not none, gives one run of all its words."""
    n = len(words.hashes)
    if not n:
        return words.hashes, words.doc
    ends = np.cumsum(words.per_doc)
    left = ends[words.doc] - np.arange(n)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * _GROW + np.where(left > i, padded[i : i + n], np.uint64(0))
    starts = ends - words.per_doc
    keep = (left >= size) | (np.arange(n) == starts[words.doc])
    return mix(total[keep]), words.doc[keep]
