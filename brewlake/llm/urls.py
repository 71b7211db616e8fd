"""Judge pages by their address: fixed rules, then learned path templates.

A rule names a host, which covers its subdomains, and the beginning of a path. Where
no rule fits, a template decides. Per host, paths form a tree of segments. Numbers
and other variable parts become wildcards first. Then sibling branches whose share of
blocked pages does not differ more than chance allows are merged into one wildcard.
A template is rejected if nearly all of its labelled pages are blocked, smoothed so
that a few pages prove nothing. Labels are given with the pages; a page without one
is labelled by its rule, if any fits.

Only built-in Spark functions run here.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from brewlake.session import job_root

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def url_parts(url: str) -> tuple[Column, Column]:
    """Host and path of an address; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def longest_rule(rules: list[Rule], host: str, path: str) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col(host) == rule.host) | F.endswith(F.col(host), F.lit("." + rule.host))) & F.startswith(F.col(path), F.lit(rule.path))
        out = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def template(path: str) -> Column:
    """The path's segments with long hex strings and numbers as wildcards."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.regexp_replace(F.regexp_replace(s, r"[0-9a-fA-F]{12,}", "*"), r"[0-9]+", "*"))


def template_verdicts(pages: DataFrame, root: str, *, min_purity: float = 0.9, prior: float = 1.0, z: float = 2.0, min_branches: int = 3) -> DataFrame:
    """Verdict by ``host`` and ``template`` for ``pages (host, template, blocked)``,
    where ``blocked`` is 1, 0 or, without a label, null. Tables are stored under ``root``."""
    spark = pages.sparkSession
    pages.groupBy("host", "template").agg(F.count("blocked").alias("known"), F.sum("blocked").alias("bad")).write.parquet(f"{root}/templates")
    leaves = spark.read.parquet(f"{root}/templates").fillna(0, ["bad"])
    steps = leaves.select("host", "template", "known", "bad", F.posexplode("template").alias("depth", "segment")).withColumn(
        "parent", F.array_join(F.slice("template", 1, F.col("depth")), "/"))
    node = ["host", "parent", "segment"]
    branches = steps.groupBy(*node).agg(F.sum("known").alias("known"), F.sum("bad").alias("bad"))
    siblings = branches.groupBy("host", "parent").agg(
        (F.sum("bad") / F.greatest(F.sum("known"), F.lit(1))).alias("rate"), F.count_if(F.col("known") > 0).alias("n"))
    spread = z * F.sqrt(F.col("rate") * (1 - F.col("rate")) / F.greatest("known", F.lit(1)))
    alike = F.when(F.col("known") > 0, F.abs(F.col("bad") / F.greatest("known", F.lit(1)) - F.col("rate")) <= spread)
    judged = branches.join(siblings, ["host", "parent"]).withColumn("alike", alike)
    # A branch without labels follows its siblings only if several of them all agree.
    agreed = judged.groupBy("host", "parent").agg(F.min("alike").alias("agreed"))
    merged = judged.join(agreed, ["host", "parent"]).select(
        *node, ((F.col("n") >= min_branches) & F.coalesce("alike", "agreed", F.lit(False))).alias("merged"))
    general = steps.join(merged, node).groupBy("host", "template").agg(F.array_join(F.transform(F.sort_array(F.collect_list(
        F.struct("depth", F.when(F.col("merged"), "*").otherwise(F.col("segment")).alias("name")))), lambda s: s["name"]), "/").alias("general"))
    general = leaves.join(general, ["host", "template"], "left").fillna("", ["general"])
    purity = general.groupBy("host", "general").agg(((F.sum("bad") + prior / 2) / (F.sum("known") + prior)).alias("purity"))
    verdict = F.when(F.col("purity") >= min_purity, "block").otherwise("allow")
    general.join(purity, ["host", "general"]).select("host", "template", "general", verdict.alias("verdict")).write.parquet(f"{root}/verdicts")
    return spark.read.parquet(f"{root}/verdicts")


def judge_urls(pages: DataFrame, rules: list[Rule], *, url: str = "url", blocked: str | None = None, **options) -> DataFrame:
    """Each row of ``pages`` as struct ``row`` with ``host``, ``path``, ``rule`` (null
    if none fits), ``template`` and ``verdict``: ``block`` or ``allow``. Addresses
    that are null or without ``://`` have an empty host and path, which is a template
    like others. Repeated rows are judged alike and count as often as they occur.

    ``blocked`` may name a column of labels (true or 1, false or 0, null for none), from
    which templates are learned. A rule still decides the pages that it fits."""
    host, path = url_parts(url)
    split = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    split = split.withColumn("found", longest_rule(rules, "host", "path")).withColumn("template", template("path"))
    label = F.when(F.col("found").isNotNull(), (F.col("found.verdict") == "block").cast("int"))
    if blocked is not None:
        label = F.coalesce(F.col("row")[blocked].cast("int"), label)
    labelled = split.select("host", "template", label.alias("blocked"))
    learned = template_verdicts(labelled, job_root(pages.sparkSession, "urls"), **options)
    return split.join(learned, ["host", "template"], "left").select(
        "row", "host", "path", "found.rule", F.col("general").alias("template"), F.coalesce("found.verdict", "verdict").alias("verdict"))


#: Hosts and paths that are always blocked or allowed.
RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def page_verdicts(spark, root: str) -> DataFrame:
    """Verdicts on the addresses of all stored pages."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, RULES).select("row.page_id", "host", "path", "rule", "verdict", "template")
