"""Mix sources to target weights within a token budget.

The budget flows down a tree of groups, such as domain, language and source. Each
node splits what it gets among its children by weight. A child that holds too few
tokens gives its rest to its siblings first; only what all of them cannot take is
missing at the parent, whose own siblings then fill in. Each leaf reads its texts in
whole epochs and then a prefix of one more, in an order drawn from a seed.

Only built-in Spark functions run here. The end of a leaf's prefix is found like a
digit of a number: token sums by the leading bits of the shuffled order, then by the
next bits inside the one bucket that holds the end. So no task ever sorts a leaf.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from brewlake.session import job_root

_DIGIT = 10


def word_count(text: str):
    """Number of blank-separated words; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")


def split_budget(leaves: DataFrame, levels: list[str], weights: dict[tuple, float], budget: int, max_epochs: int) -> DataFrame:
    """``leaves`` (levels and ``tokens``) with ``target``, the tokens each should give.

    ``weights`` maps a path from the root, such as ``("web", "en")``, to its weight
    among its siblings; others weigh 1. A weight of 0 excludes a node."""
    table = F.create_map(*[F.lit(x) for path, weight in weights.items() for x in ("\x1f".join(path), float(weight))]) if weights else None
    out = leaves.withColumn("given", F.lit(float(budget)))
    for depth in range(1, len(levels) + 1):
        path = F.concat_ws("\x1f", *levels[:depth])
        weight = F.coalesce(F.element_at(table, path), F.lit(1.0)) if table is not None else F.lit(1.0)
        # What a node can give: the tokens of all leaves below it that are not excluded further down.
        reach = F.lit(1.0)
        for lower in range(depth, len(levels) + 1):
            lower_path = F.concat_ws("\x1f", *levels[:lower])
            own = F.coalesce(F.element_at(table, lower_path), F.lit(1.0)) if table is not None else F.lit(1.0)
            reach = reach * F.when(own > 0, 1.0).otherwise(0.0)
        node = out.withColumn("room", F.col("tokens") * max_epochs * reach).groupBy(*levels[:depth]).agg(
            F.sum("room").alias("room"), F.first("given").alias("given")).withColumn("weight", weight)
        siblings = Window.partitionBy(*levels[: depth - 1], "able").orderBy("fill", *levels[:depth])
        node = node.withColumn("able", (F.col("weight") > 0) & (F.col("room") > 0)).withColumn(
            "fill", F.when(F.col("able"), F.try_divide("room", "weight")).otherwise(0.0))
        before = F.coalesce(F.sum("room").over(siblings.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        after = F.sum("weight").over(siblings.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        # Children fill up from the one with least room for its weight; the level stays where the first does not.
        node = node.withColumn("level", F.try_divide(F.col("given") - before, after))
        level = F.max(F.when(F.col("fill") > F.col("level"), F.col("level"))).over(siblings.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        share = F.when(~F.col("able"), 0.0).otherwise(F.least("room", F.coalesce(level, F.lit(float("inf"))) * F.col("weight")))
        node = node.withColumn("share", share).select(*levels[:depth], "share")
        out = out.join(node, levels[:depth]).drop("given").withColumnRenamed("share", "given")
    return out.withColumnRenamed("given", "target")


def mix_sources(docs: DataFrame, levels: dict, weights: dict[tuple, float], *, share: float, max_epochs: int = 4,
                seed: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Choose texts so that groups meet their target weights.

    ``levels`` maps level names, from the root down, to columns or expressions of
    ``docs``. The budget is ``share`` of all tokens (blank-separated words); no text
    is read more than ``max_epochs`` times. Returns each chosen row as struct ``row``
    with struct ``mix``: the levels, ``n_tokens`` and ``epochs``, how often to read it.

    A prefix ends where it is closest to the budget. Null levels count as ``""``.
    Null and wordless texts have no tokens; they are read with their leaf's whole
    epochs and prefix like others. Repeated rows have the same place in the order and
    stay or go together.
    """
    spark, names = docs.sparkSession, list(levels)
    root = job_root(spark, "mixing")
    level = {n: F.coalesce(e.cast("string"), F.lit("")) for n, e in levels.items()}
    place = F.xxhash64(F.col(key), F.lit(seed))
    sizes = docs.select(*[e.alias(n) for n, e in level.items()], place.alias("place"), word_count(text).alias("tokens"))
    sizes.write.parquet(f"{root}/sizes")
    sizes = spark.read.parquet(f"{root}/sizes")
    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    budget = int((leaves.agg(F.sum("tokens")).first()[0] or 0) * share)
    whole = F.when(F.col("tokens") > 0, F.floor(F.try_divide("target", "tokens") + 1e-9)).otherwise(0).cast("int")
    split_budget(leaves, names, weights, budget, max_epochs).select(
        *names, whole.alias("whole"), F.greatest(F.col("target") - whole * F.col("tokens"), F.lit(0.0)).alias("left")).write.parquet(f"{root}/targets")
    targets = spark.read.parquet(f"{root}/targets")
    # Each epoch has an order of its own.
    order = F.xxhash64("place", "whole")
    ends, ordered = targets.where("left > 0.5"), sizes
    ordered = sizes.join(ends.select(*names, "whole"), names).select(*names, "tokens", order.alias("order"))
    digits, used = [], 64
    while used > 0:
        used = used - _DIGIT if len(digits) < 2 else 0
        digit = f"digit_{len(digits)}"
        ordered = ordered.withColumn(digit, F.shiftright("order", used))
        sums = ordered.groupBy(*names, digit).agg(F.sum("tokens").alias("tokens"))
        running = F.sum("tokens").over(Window.partitionBy(*names).orderBy(digit))
        found = (sums.withColumn("before", running - F.col("tokens")).join(ends.select(*names, "left"), names)
                 .where((F.col("before") < F.col("left")) & (F.col("before") + F.col("tokens") >= F.col("left") - 0.5))
                 .groupBy(*names).agg(F.min_by(F.struct(digit, (F.col("left") - F.col("before")).alias("left"), F.col("tokens").alias("size")), digit).alias("end"))
                 .select(*names, "end.*"))
        found.write.parquet(f"{root}/{digit}")
        ends = spark.read.parquet(f"{root}/{digit}")
        ordered = ordered.join(ends.select(*names, digit), [*names, digit])
        digits.append(digit)
    # The text that passes the budget is taken if that comes closer to it.
    end = F.col(digits[-1]) - (F.col("size") > 2 * F.col("left")).cast("int")
    targets = targets.join(ends.select(*names, end.alias("end")), names, "left")
    chosen = docs.select(F.struct("*").alias("row"), *[e.alias(n) for n, e in level.items()], place.alias("place"),
                         word_count(text).alias("n_tokens")).join(targets, names)
    epochs = F.col("whole") + F.coalesce((order <= F.col("end")).cast("int"), F.lit(0))
    return chosen.withColumn("epochs", epochs).where("epochs > 0").select("row", F.struct(*names, "n_tokens", "epochs").alias("mix"))


#: Target weights of the corpus mix: general web text against curated sources, and languages within each.
CORPUS_WEIGHTS = {("web",): 0.6, ("curated",): 0.4, **{(d, lang): w for d in ("web", "curated") for lang, w in
                                                     (("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15))}}


def corpus_levels() -> dict:
    """Domain, language and source of a document; sources of two digits are the curated ones."""
    return {"domain": F.when(F.col("source").rlike(r"\d\d$"), "curated").otherwise("web"), "language": F.col("lang"), "origin": F.col("source")}


def corpus_mix(spark, root: str) -> DataFrame:
    """Which stored documents to read, and how often, for half a corpus of tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang", "source")
    return mix_sources(docs, corpus_levels(), CORPUS_WEIGHTS, share=0.5, seed=7).select("row.doc_id", "mix.*")
