"""From raw documents to a training mix, one filter after another.

Each stage reads what the one before has kept, stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from brewlake.llm.decontaminate import remove_contaminated
from brewlake.llm.language import UNKNOWN, language_column, train_languages
from brewlake.llm.mixing import CORPUS_WEIGHTS, corpus_levels, mix_sources
from brewlake.llm.near_duplicates import keep_first
from brewlake.llm.repeats import file_place, remove_repeats
from brewlake.session import job_root

#: Bytes of the shortest passages that are looked for; 50 words seldom take fewer.
PASSAGE_BYTES = 200


def known_language(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no known language, null and empty ones too, and name the language of
    the others. Repeated rows all stay."""
    model = train_languages(docs, key="doc_id")
    found = docs.select(F.struct("*").alias("row"), language_column(docs, model).alias("found")).where(F.col("found.lang") != UNKNOWN)
    return found.select(F.col("row").withField("lang", F.col("found.lang")).alias("row")).select("row.*")


def one_of_each(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one text of each group of near-duplicates. Repeated rows are such a group;
    null and empty texts are alike to none and stay."""
    return keep_first(docs)


def without_repeats(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of more than 50 words that occur more than once; drop texts of which
    nothing is left. Null and empty texts stay; repeated rows are copies of each other.
    What a cut leaves of a split character goes too, as do replacement characters
    (U+FFFD) of texts that are cut."""
    found = remove_repeats(docs, length=PASSAGE_BYTES, words=51, picked=PASSAGE_BYTES // 4, place=file_place(docs))
    kept = F.when(F.col("cut.n_removed") == 0, F.col("row.text")).otherwise(
        F.replace(F.make_valid_utf8(F.col("cut.kept").cast("string")), F.lit("\ufffd"), F.lit("")))
    whole = F.col("row").withField("text", kept).withField("n_chars", F.length(kept).cast("long"))
    return found.where((F.col("cut.n_removed") == 0) | (F.trim(kept) != "")).select(whole.alias("row")).select("row.*")


def without_benchmark(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts of which a twentieth or more is benchmark text, never null or empty ones."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose texts by target weights, with the number of ``epochs`` for each, which takes
    the place of such a column. Repeated rows are chosen one by one."""
    chosen = mix_sources(docs, corpus_levels(), CORPUS_WEIGHTS, share=0.5, seed=7)
    return chosen.select(F.col("row").withField("epochs", F.col("mix.epochs")).alias("row")).select("row.*")


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
]


def run(spark, sf_dir: str) -> DataFrame:
    """All stages over the stored ``documents``; no documents give no rows."""
    docs, root = spark.read.parquet(f"{sf_dir}/documents.parquet"), job_root(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs
