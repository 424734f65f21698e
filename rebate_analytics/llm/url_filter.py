"""Allowing or blocking URLs by domain rules and, where none applies, by a trained model.

The rules' own verdicts are the labels: gradient-boosted trees learn from the
look of the URLs that the rules decide, and judge the rest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebate_analytics.llm.corpus import hash_key, read_corpus, small_side, stored

# Host and path of each rule. A rule holds for its host and all subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Labelled URLs used for training at most: those with the smallest hashes.
TRAINING_URLS = 20_000
TREES, DEPTH = 12, 4

FEATURES = ["url_length", "host_length", "host_depth", "path_depth", "digit_share", "entropy", "parameters", "suffix_rarity"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A to Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Mapping[str, str]) -> Column:
    """The longest of the rules that fits ``host`` and ``path``, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, path = rule[:rule.index("/")], rule[rule.index("/"):]
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit(f".{host}")) & F.startswith(F.col("path"), F.lit(path))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add what the model looks at in ``url``, ``host`` and ``path``, but for the suffix statistics."""
    text = F.coalesce(F.col("url"), F.lit(""))
    length = F.length(text)
    characters = F.filter(F.split(text, ""), lambda c: c != "")
    # Shannon entropy of the characters, in bits.
    share = lambda c: F.size(F.filter("_characters", lambda x: x == c)) / F.size("_characters")
    entropy = F.aggregate(F.array_distinct("_characters"), F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(share(c)))
    query = F.regexp_extract(text, r"(?s)\?([^#]*)", 1)
    return (urls.withColumn("_characters", characters)
            .withColumn("url_length", length.cast("double"))
            .withColumn("host_length", F.length("host").cast("double"))
            .withColumn("host_depth", F.regexp_count("host", F.lit(r"\.")).cast("double"))
            .withColumn("path_depth", F.regexp_count("path", F.lit("/[^/]")).cast("double"))
            .withColumn("digit_share", F.coalesce(F.try_divide(F.regexp_count(text, F.lit("[0-9]")), length), F.lit(0.0)))
            .withColumn("entropy", entropy)
            .withColumn("parameters", F.regexp_count(query, F.lit("[^&]+")).cast("double"))
            .withColumn("suffix", F.substring_index("host", ".", -1)).drop("_characters"))


def suffix_statistics(urls: DataFrame) -> DataFrame:
    """How rare each host ``suffix`` is among all URLs: 0 for common ones, one more for each tenth part.

    No label goes into it, and common suffixes are alike: which of them happen to have rules that block says nothing about the rest.
    """
    counts = urls.groupBy("suffix").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 1
    return stored(counts.select("suffix", F.floor(F.log10(F.lit(total) / F.col("n"))).cast("double").alias("suffix_rarity")))


def fit_trees(labelled: DataFrame, limit: int = TRAINING_URLS) -> PipelineModel | None:
    """Train on at most ``limit`` different URLs with ``FEATURES`` and ``label``; None unless both labels occur."""
    different = labelled.select("url", *FEATURES, "label").dropDuplicates(["url"])
    sample = stored(different.orderBy(hash_key("url"), "url").limit(limit).drop("url"))
    if sample.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(featuresCol="features", maxIter=TREES, maxDepth=DEPTH, seed=1)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return PipelineModel([assemble, trees.fit(assemble.transform(sample.repartition(4)))])


def filter_urls(pages: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (or null) and ``verdict``.

    Null URLs and those without ``://`` have an empty host and path, fit no
    rule and are judged by the model. If the rules decide no URLs, or all
    alike, the rest is allowed. Repeated rows are judged alike.
    """
    split = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = split.withColumn("rule", matching_rule(rules))
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, verdict).otherwise(decided)
    seen = stored(lexical_features(ruled).withColumn("label", (decided == "block").cast("double")))
    described = seen.join(small_side(suffix_statistics(seen)), "suffix")
    model = fit_trees(described.where("rule IS NOT NULL"))
    if model is None:
        judged = described.withColumn("prediction", F.lit(0.0))
    else:
        judged = model.transform(described)
    blocked = F.coalesce(F.col("label"), F.col("prediction")) == 1
    return judged.select("page_id", "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"))


def filtered_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return filter_urls(read_corpus(spark, sf_dir, "pages"))
