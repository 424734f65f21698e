"""Scoring texts for toxicity with a sparse logistic regression.

Features are hashed words, pairs of neighbouring words and pairs with one word
skipped. FTRL-proximal training gives every feature its own learning rate and
sets most weights to zero, so the model is small enough to broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebate_analytics.llm.corpus import hash_key, read_corpus, ship_package, stored

# Labelled documents used for training at most: those with the smallest id hashes.
TRAINING_DOCUMENTS = 20_000
TOXIC_FROM = 0.7

WORDS = re.compile(r"\w+")
# Odd multipliers that tell first from second words, and neighbours from skips.
FIRST, SECOND, SKIPPED = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
SHIFT = np.uint64(34)
FILTER_BITS = 20

# FTRL-proximal settings: learning rate, its smoothing, L1 and L2 strength, passes over the sample.
ALPHA, BETA, L1, L2, PASSES = 4.0, 1.0, 4.0, 0.0, 4
# Features in fewer training documents get no weight.
MIN_DOCUMENTS = 2


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


_hashes = _Hashes()


def hashed_features(text: str | None) -> np.ndarray:
    """The 30-bit hashes of a text's words, word pairs and skip pairs, repeats included; none for null."""
    if len(_hashes) > 200_000:
        _hashes.clear()
    words = WORDS.findall((text or "").lower())
    ids = np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    first, skipped = ids * FIRST, ids * SKIPPED
    pairs, skips = first[:-1] + ids[1:] * SECOND, skipped[:-2] + ids[2:] * SECOND
    return (np.concatenate([first, pairs * FIRST, skips * FIRST]) >> SHIFT).astype(np.uint32)


def train_ftrl(rows: list[np.ndarray], labels: list[int]) -> tuple[np.ndarray, np.ndarray, float]:
    """Non-zero weights by feature, in feature order, and the bias, from the distinct features of each document."""
    flat = np.concatenate([*rows, np.empty(0, np.uint32)])
    flat.sort()
    # In sorted order, a feature of enough documents has itself that many places later.
    names = np.unique(flat[MIN_DOCUMENTS - 1:][flat[MIN_DOCUMENTS - 1:] == flat[:len(flat) - MIN_DOCUMENTS + 1]])
    del flat
    z, n = np.zeros(len(names)), np.zeros(len(names))
    # The bias is the share of toxic documents and isn't trained, so that a text without any sign gets that score.
    share = (sum(labels) + 0.1) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    known = []
    for row in rows:
        at = np.minimum(np.searchsorted(names, row), max(len(names) - 1, 0))
        known.append((at[names[at] == row] if len(names) else at[:0]).astype(np.int32))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(PASSES):
        for at, label in zip(known, labels):
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -35, 35))) - label
            squares = n[at] + error * error
            z[at] += error - (np.sqrt(squares) - np.sqrt(n[at])) / ALPHA * w
            n[at] = squares
    w = weights(slice(None))
    used = np.flatnonzero(w)
    return names[used], w[used], bias


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, np.ndarray, float]:
    """Train on at most ``limit`` labels of documents in ``docs``, those with a 0 or 1 in ``labels.toxic``.

    Features are made on all executors; one task trains on the bounded sample. Of
    documents, or labels, that share an id, one is taken.
    Without any labelled document the model has no weights.
    """
    ship_package(docs.sparkSession)
    # Labels of documents that aren't in the table must not take up places in the sample.
    sample = stored(labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
                    .join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(hash_key("doc_id"), "toxic").limit(limit))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = [np.unique(hashed_features(text)).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "features": packed})

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, labels = [], []
        for batch in batches:
            rows += [np.frombuffer(x, np.uint32) for x in batch["features"]]
            labels += batch["toxic"].tolist()
        names, weights, bias = train_ftrl(rows, labels)
        yield pd.DataFrame({"names": [names.astype("<u4").tobytes()], "weights": [weights.tobytes()], "bias": [bias]})

    rows = texts.mapInPandas(features, "doc_id long, toxic int, features binary")
    rows = rows.groupBy("doc_id").agg(F.min(F.struct("toxic", "features")).alias("_one")).select("doc_id", "_one.*")
    shuffled = rows.repartition(1).sortWithinPartitions(hash_key(F.lit(1), "doc_id"), "toxic", "features")
    model = shuffled.mapInPandas(train, "names binary, weights binary, bias double").first()
    if model is None:
        return train_ftrl([], [])
    return np.frombuffer(model["names"], "<u4"), np.frombuffer(model["weights"]), model["bias"]


def toxicity_column(spark: SparkSession, model: tuple[np.ndarray, np.ndarray, float], text: Column) -> Column:
    """The probability that a text is toxic, from its whole length; null and empty texts get the share of toxic training documents."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names, weights, bias = shared.value
        # Most features have no weight; their last bits tell without a search.
        low = np.uint32((1 << FILTER_BITS) - 1)
        weighted = np.zeros(1 << FILTER_BITS, dtype=bool)
        weighted[names & low] = True

        def total(text: str | None) -> float:
            found = hashed_features(text)
            found = np.unique(found[weighted[found & low]])
            if not len(found) or not len(names):
                return bias
            at = np.minimum(np.searchsorted(names, found), len(names) - 1)
            return bias + weights[at[names[at] == found]].sum()

        for texts in batches:
            sums = np.array([total(text) for text in texts], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return score(text)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by id, from whose labels nothing is learnt; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out`` and the ``score``, learnt from labels that aren't held out.

    Repeated rows score alike; an empty table gives no rows.
    """
    model = fit_toxicity(docs, labels.where(~is_held_out()), limit)
    return docs.select("doc_id", is_held_out().alias("held_out"),
                       toxicity_column(docs.sparkSession, model, F.col("text")).alias("score"))


def keep_civil(docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs`` that score below ``toxic_from``, with all their columns."""
    model = fit_toxicity(docs, labels.where(~is_held_out()))
    return docs.where(toxicity_column(docs.sparkSession, model, F.col("text")) < toxic_from)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it counts as toxic."""
    scored = score_documents(read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
