"""Word-level language identification for mixed-language text.

Each word gets a score per language from its three-byte pieces. The word's
script narrows the candidates to languages that use it. A Viterbi pass then
labels the words of a text, paying a penalty for each switch of language, so
that single odd words follow their surroundings but real passages in another
language become spans of their own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from brewlake.llm.sampling import fold, sample_of_each
from brewlake.llm.text import Block, blocks, find_words

UNKNOWN = "und"
_SLOTS = 1 << 16
_SCORES_AT_ONCE = 8_000_000
#: Bytes of words: ASCII letters and all bytes of other characters.
_LETTER_BYTES = np.array([65 <= b < 91 or 97 <= b < 123 or b >= 128 for b in range(256)])
_FOLD = np.array([b + 32 if 65 <= b < 91 else b if _LETTER_BYTES[b] else 0 for b in range(256)], np.uint32)
#: First UTF-8 byte of the characters of each script.
_SCRIPTS = {
    "latin": [*range(65, 91), *range(97, 123), *range(0xC3, 0xCA)], "greek": range(0xCD, 0xD0),
    "cyrillic": range(0xD0, 0xD5), "armenian": [0xD5], "hebrew": range(0xD6, 0xD8), "arabic": range(0xD8, 0xDE),
    "indic": [0xE0], "georgian and others": [0xE1], "kana": [0xE3], "han": range(0xE4, 0xEA), "hangul": range(0xEA, 0xEE),
}
_SCRIPT_OF = np.zeros(256, np.uint8)
for _number, _bytes in enumerate(_SCRIPTS.values(), 1):
    _SCRIPT_OF[list(_bytes)] = _number


class LanguageModel(NamedTuple):
    """``weights[slot, language]`` log probabilities; ``uses[script, language]``."""

    languages: list[str]
    weights: np.ndarray
    uses: np.ndarray


def _pieces(block: Block) -> np.ndarray:
    """The slot of the three-byte piece around each byte."""
    low = _FOLD[block.data]
    mixed = low * np.uint32(0x9E3779B1)
    mixed[1:] += low[:-1] * np.uint32(0x85EBCA6B)
    mixed[:-1] += low[1:] * np.uint32(0xC2B2AE35)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x27D4EB2F)
    return mixed >> np.uint32(16)


def _counts(batches):
    """Per batch: how often each language has each slot and script (scripts follow the slots)."""
    for batch in batches:
        names, code = np.unique(np.array(batch["lang"].to_pylist(), object).astype(str), return_inverse=True)
        total = np.zeros((len(names), _SLOTS + len(_SCRIPTS) + 1), np.int64)
        for block in blocks(batch["text"]):
            start, per_doc = find_words(block, _LETTER_BYTES)
            size = np.diff(block.bounds)
            owner = np.repeat(code[block.first : block.first + len(size)], size)
            inside = _LETTER_BYTES[block.data]
            flat = owner[inside] * total.shape[1] + _pieces(block)[inside]
            total += np.bincount(flat, minlength=total.size).reshape(total.shape)
            if len(start):
                script = np.maximum.reduceat(_SCRIPT_OF[block.data], start)
                flat = np.repeat(code[block.first : block.first + len(size)], per_doc) * total.shape[1] + _SLOTS + script
                total += np.bincount(flat, minlength=total.size).reshape(total.shape)
        for name, row in zip(names, total, strict=True):
            slot = np.flatnonzero(row)
            yield pa.record_batch({"lang": pa.array([name] * len(slot), pa.string()), "slot": slot.astype(np.int32), "n": row[slot]})


def train_languages(labelled: DataFrame, *, key: str, text: str = "text", lang: str = "lang",
                    sample_rows: int = 20_000) -> LanguageModel:
    """Learn from the rows whose text and language are not null: of each language
    all rows, or about ``sample_rows`` (chosen by ``key``) if it has more. A rare
    language is thus learned in full however many rows the others have. The model
    holds 65,536 weights a language. Without any such row it knows no language."""
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = sample_of_each(known, "key", "lang", sample_rows).select("text", "lang")
    counts = (sample.mapInArrow(_counts, "lang string, slot int, n long")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow())
    languages, code = np.unique(np.array(counts["lang"].to_pylist(), object).astype(str), return_inverse=True)
    table = np.zeros((_SLOTS + len(_SCRIPTS) + 1, len(languages)))
    table[counts["slot"].to_numpy(), code] = counts["n"].to_numpy()
    pieces, scripts = table[:_SLOTS] + 0.1, table[_SLOTS:]
    uses = scripts >= 0.01 * np.maximum(scripts.sum(0), 1)
    uses[0] = True  # a word of no known script
    uses[~uses.any(1)] = True
    return LanguageModel(languages.tolist(), np.log(pieces / pieces.sum(0)).astype(np.float32), uses)


def _word_scores(block: Block, start: np.ndarray, model: LanguageModel) -> np.ndarray:
    inside = _LETTER_BYTES[block.data]
    slot = _pieces(block)
    script = np.maximum.reduceat(_SCRIPT_OF[block.data], start)
    seen = np.flatnonzero(model.uses[np.unique(script)].any(0))  # languages that some word here may have
    scores = np.full((len(start), len(model.languages)), -1e9, np.float32)
    for k in seen:
        own = np.where(inside, model.weights[:, k][slot], np.float32(0))
        scores[:, k] = np.where(model.uses[script, k], np.add.reduceat(own, start), np.float32(-1e9))
    return scores


def best_path(scores: np.ndarray, per_doc: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path through each text; a switch
    costs ``penalty``. All texts advance together, one word at a time."""
    order = np.argsort(-per_doc, kind="stable")
    first = (np.cumsum(per_doc) - per_doc)[order]
    active = len(per_doc) - np.searchsorted(np.sort(per_doc), np.arange(per_doc.max(initial=0)), "right")
    came = np.empty(scores.shape, np.int16)  # the language before, for each language now
    own = np.arange(scores.shape[1], dtype=np.int16)
    value = np.zeros((len(per_doc), scores.shape[1]), np.float32)
    end = np.zeros(len(per_doc), np.int64)
    for t, n in enumerate(active.tolist()):
        end[n : len(value)] = value[n:].argmax(1)
        value, at = value[:n], first[:n] + t
        lead = value.argmax(1)
        switched = value[np.arange(n), lead][:, None] - np.float32(penalty)
        came[at] = np.where(value >= switched, own, lead[:, None])
        value = np.maximum(value, switched)
        value -= value.max(1)[:, None]
        value += scores[at]
    end[: len(value)] = value.argmax(1)
    label = np.empty(len(scores), np.int16)
    for t in range(len(active) - 1, -1, -1):
        at = first[: active[t]] + t
        label[at] = end[: active[t]]
        end[: active[t]] = came[at, end[: active[t]]]
    return label


def _has_letter(block: Block) -> np.ndarray:
    out = np.zeros(len(block.bounds) - 1, bool)
    at = np.flatnonzero(_LETTER_BYTES[block.data] & (block.data < 128))
    edges = np.searchsorted(at, block.bounds)
    out[:] = np.diff(edges) > 0
    for k in np.flatnonzero(~out & (np.diff(block.bounds) > 0)):
        text = block.data[block.bounds[k] : block.bounds[k + 1]].tobytes().decode("utf-8", "replace")
        out[k] = any(c.isalpha() for c in text)
    return out


def _label(group: list, model: LanguageModel, penalty: float) -> pa.Array:
    """Language, share of words and spans of the texts of some blocks."""
    per_doc = np.concatenate([g[1] for g in group])
    letters = np.concatenate([g[2] for g in group])
    start = np.concatenate([g[3] for g in group])
    n_docs, n_langs = len(per_doc), len(model.languages)
    names = pa.array([*model.languages, UNKNOWN])
    if not n_langs or not len(start):
        label, letters = np.zeros(len(start), np.int16), letters & False
        votes = np.zeros((n_docs, 1))
    else:
        label = best_path(np.concatenate([g[0] for g in group]), per_doc, penalty)
        votes = np.bincount(np.repeat(np.arange(n_docs), per_doc) * n_langs + label, minlength=n_docs * n_langs).reshape(n_docs, -1)
    pick = np.where(letters, votes.argmax(1), n_langs)
    share = np.where(letters, votes.max(1) / np.maximum(per_doc, 1), 0.0)
    edges = np.concatenate([[0], np.cumsum(per_doc)])
    change = np.ones(len(start), bool)
    change[1:] = label[1:] != label[:-1]
    change[edges[:-1][per_doc > 0]] = True
    change &= np.repeat(letters, per_doc)
    at = np.flatnonzero(change)
    spans = pa.StructArray.from_arrays([pa.array(start[at].astype(np.int64)), names.take(pa.array(label[at]))], ["first_byte", "lang"])
    offsets = pa.array(np.searchsorted(at, edges).astype(np.int32))
    return pa.StructArray.from_arrays([names.take(pa.array(pick)), pa.array(share), pa.ListArray.from_arrays(offsets, spans)], ["lang", "share", "spans"])


def language_column(docs: DataFrame, model: LanguageModel, text: str = "text", *, penalty: float = 12.0):
    """A struct column: the language of most words, their share of all words,
    and the spans ``(first_byte, lang)``. Null texts, texts without a letter and
    any text under a model without languages are ``und`` with share 0."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, share double, spans array<struct<first_byte:long,lang:string>>")
    def identify(texts: pa.Array) -> pa.Array:
        model, group, held, out = sent.value, [], 0, []
        for block in blocks(texts):
            start, per_doc = find_words(block, _LETTER_BYTES)
            scores = _word_scores(block, start, model) if len(start) else np.zeros((0, len(model.languages)), np.float32)
            begin = np.repeat(block.bounds[:-1], per_doc)
            group.append((scores, per_doc, _has_letter(block), start - begin))
            held += scores.size
            if held >= _SCORES_AT_ONCE:
                out.append(_label(group, model, penalty))
                group, held = [], 0
        if group or not out:
            out.append(_label(group or [(np.zeros((0, 1)), np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64))], model, penalty))
        return pa.concat_arrays(out)

    return identify.asNondeterministic()(F.col(text))


def identify_languages(spark, root: str) -> DataFrame:
    """Language of every stored document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = train_languages(docs.where(~held_out), key="doc_id")
    found = docs.select("doc_id", held_out.alias("held_out"), language_column(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score"),
                        F.size("found.spans").alias("n_spans"))
