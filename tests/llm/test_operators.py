"""Training-text operators against brute-force versions. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from brewlake.llm import near_duplicates as near_duplicates_module
from brewlake.llm.decontaminate import contamination, remove_contaminated
from brewlake.llm.language import UNKNOWN, language_column, train_languages
from brewlake.llm.mixing import mix_sources
from brewlake.llm.near_duplicates import dart_signatures, keep_first, near_duplicates
from brewlake.llm.quality import quality_column, train_quality
from brewlake.llm.repeats import file_place, remove_repeats
from brewlake.llm.top_scores import top_scores
from brewlake.llm.urls import Rule, judge_urls

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _fold(text):
    """A-Z in lower case, and no other letters."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _text(rnd, n):
    return " ".join(rnd.choice("alpha beta gamma delta épsilon zeta eta theta iota kappa".split()) + str(rnd.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts, copies, near copies and odd rows, stored as a table would be; ``row`` is an extra column with a clashing name."""
    import tempfile

    rnd = random.Random(3)
    texts = [_text(rnd, rnd.randrange(1, 160)) for _ in range(40)]
    texts += [texts[5], texts[5].upper(), texts[7] + " more", texts[9][: len(texts[9]) // 2] + texts[11], None, "", " \n", "...", "x", "x", texts[12] * 40]
    rows = [(k, t, "en" if k % 3 else None, f"s{k % 4}", k) for k, t in enumerate(texts)] + [(3, texts[3], "en", "s3", 3)]
    path = tempfile.mkdtemp(prefix="brewlake-docs-") + "/docs"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row long").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def _words(text):
    return WORD.findall(_fold(text))


@pytest.mark.parametrize("picked", [0, 15])
def test_repeats_match_brute_force(docs, picked):
    length, rows = 60, [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[p : p + length] for _, t in rows for p in range(len(t) - length + 1))
    want = Counter()
    for key, text in rows:
        cut = np.zeros(len(text), bool)
        for p in range(len(text) - length + 1):
            if seen[text[p : p + length]] > 1:
                cut[p : p + length] = True
        want[key, np.frombuffer(text, np.uint8)[~cut].tobytes(), int(cut.sum())] += 1
    got = remove_repeats(docs, length=length, picked=picked).select("row.doc_id", "cut.kept", "cut.n_removed").collect()
    assert Counter((r[0], bytes(r[1]), r[2]) for r in got) == want
    assert remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("by_file", [True, False])
def test_repeats_are_cut_from_their_own_texts_when_files_are_split_anew(spark, docs, by_file):
    """As when a cluster gains or loses cores between two reads of the stored table."""
    def cut():
        return remove_repeats(docs, length=60, place=file_place(docs) if by_file else None).select("row.doc_id", "cut.kept", "cut.n_removed")

    rows = lambda found: Counter((r[0], bytes(r[1]), r[2]) for r in found.collect())
    want, later, parts = rows(cut()), cut(), docs.rdd.getNumPartitions()
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(*docs.inputFiles()).rdd.getNumPartitions() < parts
        assert rows(later) == want
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.fixture(scope="module")
def family(spark):
    """One text, altered more and more: many of its copies are alike to others but not to the text itself."""
    import tempfile

    rnd, base = random.Random(8), [f"w{k}" for k in range(90)]
    texts = [" ".join(f"x{rnd.random()}" if rnd.random() < k / 3000 else w for w in base) for k in range(150)]
    path = tempfile.mkdtemp(prefix="brewlake-family-") + "/docs"
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("table, block_bytes", [("docs", 1 << 19), ("family", 1 << 19), ("family", 20_000)])
def test_near_duplicates_match_brute_force(request, monkeypatch, table, block_bytes):
    monkeypatch.setattr("brewlake.llm.near_duplicates._BLOCK_BYTES", block_bytes)
    docs = request.getfixturevalue(table)
    rows = docs.collect()
    sets = [frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if (w := _words(r.text)) else None for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    found = near_duplicates(docs)
    assert found.where("first").count() == len(set(group)) == keep_first(docs).count()
    by_class = Counter(r.class_id for r in found.collect())
    assert sorted(by_class.values()) == sorted(Counter(group).values())
    assert keep_first(docs).columns == docs.columns and keep_first(docs.limit(0)).count() == 0


def test_texts_of_a_family_do_not_meet_again_in_every_bucket(family, monkeypatch):
    met, deal = [], near_duplicates_module._meetings

    def counted(members):
        dealt = deal(members)
        met.append(dealt.count())
        return dealt

    monkeypatch.setattr(near_duplicates_module, "_meetings", counted)
    near_duplicates(family)
    assert 0 < met[0] < 10 * family.count()


def test_signatures_agree_as_weighted_jaccard():
    elements = np.arange(1, 301, dtype=np.uint64)
    one, other = np.ones(300), np.where(np.arange(300) < 100, 2.5, 0.5)
    signs = dart_signatures(np.tile(elements, 200) + np.repeat(np.arange(200, dtype=np.uint64) // 2 * 1000, 300),
                            np.tile(np.concatenate([one, other]), 100), np.repeat(np.arange(200), 300), 200)
    want = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert abs((signs[::2] == signs[1::2]).mean() - want) < 0.02


def test_contamination_matches_brute_force(spark, docs):
    text = {r.doc_id: r.text for r in docs.collect()}
    items = [(1, " ".join(text[1].split()[:20])), (2, text[2].upper()), (3, "alpha1"), (None, None), (5, ""), (6, "beta2 gamma3")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for key, item in items:
        w = _words(item)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(key))
    for block_words in (4_000_000, 5):  # in one pass, and in several
        for r in contamination(docs, bench, block_words=block_words).select("row.text", "found.*", "contaminated").collect():
            w = _words(r.text)
            hit, names = set(), set()
            for gram, keys in windows.items():
                for k in range(len(w) - len(gram) + 1):
                    if tuple(w[k : k + len(gram)]) == gram:
                        hit |= set(range(k, k + len(gram)))
                        names |= keys
            assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(names))
            assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
    assert remove_contaminated(docs, bench.limit(0)).count() == docs.count()


@pytest.mark.parametrize("block_rows", [(1 << 12, 1 << 17), (50, 50)])
def test_top_scores_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr("brewlake.llm.top_scores._BLOCK_ROWS", block_rows)
    rnd = np.random.default_rng(2)
    vectors = {k: rnd.integers(-20, 20, 8).tolist() for k in range(300)} | {300: [1] * 8, 301: [1] * 8}
    rows = [*vectors.items(), (302, None), (303, [1, None]), (None, [1])]
    found = top_scores(spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(4), F.col("vec_id") % 20 == 0, k=5).collect()
    want = set()
    for q in range(0, 301, 20):
        best = sorted((-int(np.dot(vectors[q], v)), k) for k, v in vectors.items() if k != q)[:5]
        want |= {(q, n, k, -s) for n, (s, k) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want


def test_languages_of_mixed_text(spark):
    said = {"en": "the house and the garden with water", "de": "das schöne Haus und der große Garten", "ru": "большой дом и сад"}
    train = spark.createDataFrame([(k, t, lang) for k, (lang, t) in enumerate(said.items())], "doc_id long, text string, lang string")
    model = train_languages(train, key="doc_id")
    texts = [*said.values(), f"{said['en']} {said['ru']} {said['en']}", None, "", "12 !"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    found = [r.f for r in rows.select(language_column(rows, model).alias("f")).collect()]
    assert [f.lang for f in found] == ["en", "de", "ru", "en", UNKNOWN, UNKNOWN, UNKNOWN]
    assert [s.lang for s in found[3].spans] == ["en", "ru", "en"]
    nothing = train_languages(train.limit(0), key="doc_id")
    assert {r.f.lang for r in rows.select(language_column(rows, nothing).alias("f")).collect()} == {UNKNOWN}


def test_rare_language_is_learned_beside_a_common_one(spark):
    rows = [(k, "the house and the garden with water", "en") for k in range(3000)] + [(3000, "das schöne Haus und der große Garten", "de")]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_languages(train, key="doc_id", sample_rows=20)
    assert model.languages == ["de", "en"]
    found = train.where("doc_id >= 2999").select("lang", language_column(train, model).alias("f")).collect()
    assert [r.f.lang for r in found] == [r.lang for r in found]


def test_quality_on_held_out_rows(spark):
    rnd = random.Random(4)
    rows = [(k, _text(rnd, 30) if k % 2 else " ".join(w + "!!" for w in _text(rnd, 30).upper().split()), k % 2) for k in range(200)]
    data = spark.createDataFrame([*rows, (200, None, 1), (201, "", None)], "doc_id long, text string, quality int")
    weights = train_quality(data.where("doc_id < 100"), key="doc_id")
    scored = data.where("doc_id >= 100").select("quality", quality_column(data, weights).alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == (r.quality == 1) for r in scored[:100]]) > 0.95
    assert all(0 <= r.p <= 1 for r in scored)
    assert np.all(train_quality(data.limit(0), key="doc_id") == 0)


def test_mixing_shares_shortages_with_siblings_first(spark):
    rows = [(k, "w " * 10, domain, lang) for k, (domain, lang) in enumerate(
        [("web", "en")] * 200 + [("web", "de")] * 5 + [("books", "en")] * 200 + [("books", None)] * 20)]
    data = spark.createDataFrame([*rows, (999, None, "web", "en")], "doc_id long, text string, domain string, lang string")
    levels = {"d": F.col("domain"), "l": F.col("lang")}
    mixed = mix_sources(data, levels, {("web",): 1, ("books",): 1, ("books", ""): 0}, share=0.4, max_epochs=2)
    tokens = {(r.d, r.l): r.t for r in mixed.groupBy("mix.d", "mix.l").agg(F.sum(F.col("mix.n_tokens") * F.col("mix.epochs")).alias("t")).collect()}
    # Half of 1,700 tokens for each domain; German gives all it has twice, English web text the rest.
    assert tokens == {("web", "de"): 100, ("web", "en"): 750, ("books", "en"): 850}
    assert mix_sources(data.limit(0), levels, {}, share=0.5).count() == 0


def test_url_rules_and_templates(spark):
    rules = [Rule("block", "net", "/"), Rule("allow", "ok.net", "/en/"), Rule("block", "bad.org", "/old/")]
    urls = ["http://A.net/x?y", "https://www.ok.net/en/1#t", "http://ok.net", "ftp://other.com/a/b", None, "no address", "http://notok.net.com/x"]
    found = {r[0]: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules)
             .select("row.url", "host", "path", "rule", "verdict").collect()}
    assert found == {
        urls[0]: ("a.net", "/x", "net/", "block"), urls[1]: ("www.ok.net", "/en/1", "ok.net/en/", "allow"), urls[2]: ("ok.net", "", None, "allow"),
        urls[3]: ("other.com", "/a/b", None, "allow"), None: ("", "", None, "allow"), urls[5]: ("", "", None, "allow"), urls[6]: ("notok.net.com", "/x", None, "allow")}


@pytest.mark.parametrize("folder", ["/", "/a/b/c/d/"])
def test_url_templates_are_learned_from_labels(spark, folder):
    rows = [(f"http://a.com{folder}{kind}/{k}", kind == "spam" if k else None) for kind in ("spam", "news") for k in range(20)]
    judged = judge_urls(spark.createDataFrame(rows, "url string, blocked boolean"), [], blocked="blocked")
    found = {r.url: r.verdict for r in judged.where("row.blocked is null").select("row.url", "verdict").collect()}
    assert found == {f"http://a.com{folder}spam/0": "block", f"http://a.com{folder}news/0": "allow"}
