"""Token counts of documents that are edited.

A text is cut into pre-tokens, which a byte-pair tokenizer encodes one by one, so
their counts add up. They are kept in a balanced tree with the characters and tokens
of each subtree. An edit encodes only the pre-tokens that it touches and the context
that could change their borders, up to the first border that the old text had too;
from there on old and new pre-tokens are the same. Then the sums above are renewed.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: How texts are split for the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LEAF = 256
#: How many characters before an edit a pre-token may have looked at: an apostrophe and two letters.
_CONTEXT = 3
_CACHED = 300_000


class Node(NamedTuple):
    """A subtree: its characters, tokens and height, and two subtrees or the sizes
    (``[2, n]``: characters and tokens) of up to ``_LEAF`` pre-tokens."""

    chars: int
    tokens: int
    height: int
    left: Node | None
    right: Node | None
    sizes: np.ndarray | None


_EMPTY = Node(0, 0, 0, None, None, np.zeros((2, 0), np.int32))


def _leaf(sizes: np.ndarray) -> Node:
    chars, tokens = sizes.sum(1).tolist()
    return Node(chars, tokens, 0, None, None, sizes)


def join(left: Node, right: Node) -> Node:
    """One balanced tree with the pre-tokens of both, in order."""
    if not left.chars or not right.chars:
        return left if left.chars else right
    if left.sizes is not None and right.sizes is not None and left.sizes.shape[1] + right.sizes.shape[1] <= _LEAF:
        return _leaf(np.concatenate([left.sizes, right.sizes], 1))
    if left.height > right.height + 1:
        return _balanced(left.left, join(left.right, right))
    if right.height > left.height + 1:
        return _balanced(join(left, right.left), right.right)
    return _branch(left, right)


def _branch(left: Node, right: Node) -> Node:
    return Node(left.chars + right.chars, left.tokens + right.tokens, 1 + max(left.height, right.height), left, right, None)


def _balanced(left: Node, right: Node) -> Node:
    """A branch of two subtrees whose heights differ by two at most."""
    if right.height > left.height + 1:
        low, high = right.left, right.right
        if low.height > high.height:
            return _branch(_branch(left, low.left), _branch(low.right, high))
        return _branch(_branch(left, low), high)
    if left.height > right.height + 1:
        high, low = left.left, left.right
        if low.height > high.height:
            return _branch(_branch(high, low.left), _branch(low.right, right))
        return _branch(high, _branch(low, right))
    return _branch(left, right)


def split(node: Node, at: int) -> tuple[Node, Node]:
    """The pre-tokens that end at character ``at`` or before, and the others."""
    if at <= 0:
        return _EMPTY, node
    if at >= node.chars:
        return node, _EMPTY
    if node.sizes is not None:
        k = int(np.searchsorted(np.cumsum(node.sizes[0]), at, "right"))
        return _leaf(node.sizes[:, :k]), _leaf(node.sizes[:, k:])
    if at < node.left.chars:
        one, other = split(node.left, at)
        return one, join(other, node.right)
    one, other = split(node.right, at - node.left.chars)
    return join(node.left, one), other


class Counter:
    """Counts tokens with a vocabulary file of ranks (``.tiktoken``)."""

    def __init__(self, vocabulary: bytes):
        import regex
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(PATTERN)
        self.count = lru_cache(_CACHED)(lambda piece: len(encoding.encode_ordinary(piece)))

    def _tree(self, pieces: list[str]) -> Node:
        sizes = np.array([list(map(len, pieces)), list(map(self.count, pieces))], np.int32).reshape(2, -1)
        level = [_leaf(sizes[:, k : k + _LEAF]) for k in range(0, len(pieces), _LEAF)]
        while len(level) > 1:
            level = [join(*level[k : k + 2]) if k + 1 < len(level) else level[k] for k in range(0, len(level), 2)]
        return level[0] if level else _EMPTY

    def build(self, text: str) -> Node:
        return self._tree(self.pattern.findall(text))

    def edit(self, text: str, tree: Node, start: int, end: int, new: str) -> tuple[str, Node, int]:
        """Replace ``text[start:end]``: the new text, its tree, and the characters encoded."""
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        changed = text[:start] + new + text[end:]
        back = max(start - _CONTEXT, 0)
        while back > 0 and text[back - 1].isspace():  # white space is split by what follows its whole run
            back -= 1
        before, rest = split(tree, back)
        pieces, at, grown = [], before.chars, len(new) - (end - start)
        for found in self.pattern.finditer(changed, at):
            pieces.append(found.group())
            at = found.end()
            if at >= start + len(new) and at < len(changed):
                touched, after = split(rest, at - grown - before.chars)
                if touched.chars == at - grown - before.chars:  # the old text had this border too
                    return changed, join(join(before, self._tree(pieces)), after), at - before.chars
        return changed, join(before, self._tree(pieces)), at - before.chars


def edited_counts(docs: DataFrame, vocabulary: bytes, *, text: str = "text", edits: str = "edits") -> DataFrame:
    """Each row as struct ``row`` beside struct ``count``: ``n_tokens`` of the text,
    ``n_tokens_edited`` after its edits, and ``chars_encoded`` for them.

    ``edits`` is an array of structs (start, end, text), applied in turn, each to the
    text as the ones before left it. Positions count characters from 0 and are held
    inside the text. Null texts are empty; null edits change nothing, and a null in
    an edit is 0 or an empty text. ``vocabulary`` is the content of a rank file.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("n_tokens long, n_tokens_edited long, chars_encoded long")
    def count(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        counter = Counter(sent.value)
        for texts, edits in batches:
            out = np.zeros((3, len(texts)), np.int64)
            for k, (one, changes) in enumerate(zip(texts, edits, strict=True)):
                own = one.as_py() or ""
                tree = counter.build(own)
                out[0, k] = tree.tokens
                for change in changes.as_py() or ():
                    if change is not None:
                        start, end, new = change.values()
                        own, tree, encoded = counter.edit(own, tree, start or 0, end or 0, new or "")
                        out[2, k] += encoded
                out[1, k] = tree.tokens
            yield pa.StructArray.from_arrays([pa.array(x) for x in out], ["n_tokens", "n_tokens_edited", "chars_encoded"])

    return docs.select(F.struct("*").alias("row"), count.asNondeterministic()(F.col(text), F.col(edits)).alias("count"))
