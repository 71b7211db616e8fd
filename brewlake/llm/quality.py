"""Text quality by logistic regression on hashed word n-grams.

Single words and word pairs are hashed into a fixed weight vector, trained with
follow-the-regularised-leader (FTRL-proximal) updates. Runs of punctuation count
as words too, since broken markup and noise show there. A score is one sparse
dot product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from brewlake.llm.sampling import bounded_sample, fold
from brewlake.llm.text import TOKEN_BYTES, WORD_BYTES, blocks, byte_table, split_words

SLOTS = 1 << 18
_KINDS = np.where(WORD_BYTES != 0, 1, np.where(TOKEN_BYTES != 0, 2, 0)).astype(np.uint8)
_KINDS[65:91] = 1
_BYTES = byte_table(lambda b: TOKEN_BYTES[b] != 0, fold_case=False)  # capitals tell: noise is often all capitals


def _features(texts: pa.Array):
    """Per block: slots of all words and word pairs, and the texts' edges in them."""
    for block in blocks(texts):
        words = split_words(block, _BYTES, _KINDS)
        edges = np.concatenate([[0], np.cumsum(words.per_doc)])
        pair = words.hashes.copy()  # a text's first word pairs with its start
        if len(pair):
            pair[1:] += words.hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)
            heads = edges[:-1][words.per_doc > 0]
            pair[heads] = words.hashes[heads] * np.uint64(5)
            pair *= np.uint64(0xD6E8FEB86659FD93)
            pair[1:][words.hashes[1:] == words.hashes[:-1]] = 0  # one slot for any word said twice in a row
        slots = np.stack([words.hashes >> np.uint64(46), pair >> np.uint64(46)], 1).astype(np.int32)
        yield slots.ravel(), 2 * edges


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, *, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.05,
             l2: float = 1.0, epochs: int = 3) -> np.ndarray:
    """FTRL-proximal over rows of slots; the last weight is the intercept."""
    z, n, w = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    for _ in range(epochs):
        for slots, label in zip(rows, labels, strict=True):
            at, count = np.unique(slots, return_counts=True)
            at, x = np.append(at, SLOTS), np.append(count / max(len(slots), 1) ** 0.5, 1.0)
            zs, ns = z[at], n[at]
            own = np.where(np.abs(zs) > l1, (np.sign(zs) * l1 - zs) / ((beta + np.sqrt(ns)) / alpha + l2), 0.0)
            g = (1 / (1 + np.exp(-np.clip(own @ x, -30, 30))) - label) * x
            z[at] += g - (np.sqrt(ns + g * g) - np.sqrt(ns)) / alpha * own
            n[at] += g * g
    return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), w).astype(np.float32)


def train_quality(labelled: DataFrame, *, key: str, text: str = "text", label: str = "quality",
                  sample_rows: int = 16_000) -> np.ndarray:
    """Fit on about ``sample_rows`` rows (chosen by ``key``) with a label of 0 or 1.

    FTRL sees one row after another, so one task holds the sample's slots: about
    4 KB for a text of 500 words. Without labelled rows every score is 0.5."""
    def extract(batches):
        for batch in batches:
            lists = pa.concat_arrays([pa.ListArray.from_arrays(pa.array(e.astype(np.int32)), pa.array(s)) for s, e in _features(batch["text"])])
            yield pa.record_batch({"k": batch["k"], "y": batch["y"], "slots": lists})

    def fit(batches):
        rows = [(k, y, np.array(s, np.int32)) for b in batches for k, y, s in zip(b["k"].to_pylist(), b["y"].to_pylist(), b["slots"].to_numpy(zero_copy_only=False), strict=True)]
        rows.sort(key=lambda r: r[:2])
        yield pa.record_batch({"w": fit_ftrl([r[2] for r in rows], np.array([r[1] for r in rows], float))})

    known = labelled.where(F.col(label).isin(0, 1) & F.col(text).isNotNull())
    sample = bounded_sample(known, key, sample_rows).select(
        F.xxhash64(F.col(key), F.lit(5)).alias("k"), F.col(label).cast("int").alias("y"), F.col(text).alias("text"))
    fitted = sample.mapInArrow(extract, "k long, y int, slots array<int>").repartition(1).mapInArrow(fit, "w float").toArrow()
    return fitted["w"].to_numpy() if len(fitted) else np.zeros(SLOTS + 1, np.float32)


def quality_column(docs: DataFrame, weights: np.ndarray, text: str = "text"):
    """The probability of label 1 per row; a null text is scored as an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights, out = sent.value, [np.zeros(0)]
        for slots, edges in _features(texts):
            total = np.concatenate([[0.0], np.cumsum(weights[slots], dtype=np.float64)])
            size = np.diff(edges)
            margin = np.diff(total[edges]) / np.sqrt(np.maximum(size, 1)) + weights[SLOTS]
            out.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
        return pa.array(np.concatenate(out))

    return score.asNondeterministic()(F.col(text))


def score_quality(spark, root: str) -> DataFrame:
    """Quality of every stored document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    weights = train_quality(docs.join(labels.where(~held_out), "doc_id"), key="doc_id")
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_column(docs, weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
