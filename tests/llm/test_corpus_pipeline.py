"""The stages of the corpus pipeline on small made-up texts, odd rows included."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, epochs string"
WORDS = {"en": "the house and garden with water under every old tree", "de": "das schöne Haus und der große Garten hinter einem alten Baum"}


def _text(rnd, lang, n):
    return " ".join(rnd.choice(WORDS[lang].split()) + rnd.choice(["", "s", "ly", "en"]) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Stored documents with a shared passage of 52 short words (under 400 bytes), a
    benchmark text, copies, and null, empty and wordless texts."""
    rnd, root = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    passage, item = " ".join(f"a{k}" for k in range(100, 152)), _text(rnd, "en", 40)
    texts = [(_text(rnd, lang, 80), lang) for lang in ("en", "de") for _ in range(15)]
    texts += [(f"{_text(rnd, 'en', 60)} {passage} {_text(rnd, 'en', 60)}", "en") for _ in range(3)]
    texts += [(f"{_text(rnd, 'en', 20)} {item}", "en"), (texts[0][0], "en"), (None, "en"), ("", None), ("?! 12", "en")]
    rows = [(k, t, lang, f"s{k % 3}", None if t is None else len(t), "x") for k, (t, lang) in enumerate(texts)]
    spark.createDataFrame([*rows, rows[1]], SCHEMA).coalesce(2).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, passage, item


def test_each_stage_treats_odd_rows_as_stated(spark, tables):
    root, passage, item = tables
    docs = spark.read.parquet(f"{root}/documents.parquet")
    ids = lambda rows: sorted(r.doc_id for r in rows)
    every = docs.collect()
    odd = [r.doc_id for r in every if not r.text or r.text == "?! 12"]

    named = pipeline.known_language(spark, docs, root).collect()
    assert ids(named) == sorted(r.doc_id for r in every if r.doc_id not in odd)
    first = pipeline.one_of_each(spark, docs, root).collect()
    assert len(first) == len({r.text for r in every if r.doc_id not in odd}) + len(odd) and set(odd) <= set(ids(first))
    cut = pipeline.without_repeats(spark, pipeline.one_of_each(spark, docs, root), root)
    assert cut.columns == docs.columns
    kept = {r.doc_id: r for r in cut.collect()}
    assert not any(passage in (r.text or "") for r in kept.values()) and set(odd) <= set(kept)
    before = {r.doc_id: r.text for r in every}
    changed = [k for k, r in kept.items() if r.text != before[k]]
    assert changed == [k for k, r in kept.items() if passage in (before[k] or "")] and len(changed) == 3
    assert all(kept[k].n_chars == len(kept[k].text) > 100 for k in changed)
    clean = pipeline.without_benchmark(spark, docs, root).collect()
    assert ids(clean) == sorted(r.doc_id for r in every if item not in (r.text or ""))
    chosen = pipeline.mixed(spark, docs, root)
    assert chosen.columns == docs.columns and all(r.epochs > 0 for r in chosen.collect())


def test_pipeline_runs_and_keeps_clean_texts_only(spark, tables):
    root, passage, item = tables
    found = pipeline.run(spark, root).collect()
    assert found and all(r.text and passage not in r.text and item not in r.text for r in found)
    assert len({r.text for r in found}) == len(found)


def test_no_documents(spark, tables, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables[0]}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
