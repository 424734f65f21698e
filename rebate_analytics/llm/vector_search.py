"""Exact top-k search by inner product with a uniform threshold, in three phases.

A score is the sum of partial scores over slices of the dimensions. First,
each block of candidates lists the vectors with the best partial scores and adds up
their true scores; the k-th best of all lists is a cutoff that the k-th result
cannot fall below. Next, only candidates with some partial score of at least the cutoff
divided by the number of slices can reach it. Last, the scores of these are
resolved exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebate_analytics.llm.corpus import hash_key, read_corpus, ship_package, stored

TOP = 20
SCALE = 64
QUERY_EVERY = 20
SLICES = 2
# Vectors in a block of candidates and in a block of queries, about.
CANDIDATE_BLOCK, QUERY_BLOCK = 32_768, 128
# Up to here, sums of products of whole numbers are exact in floating point.
EXACT = 2.0 ** 53


def is_finite_vector(vector: str) -> Column:
    """Whether a vector is there and has no null, infinite or NaN component."""
    strange = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~strange


def _matrix(vectors: list, width: int) -> np.ndarray:
    """Vectors as whole numbers in rows of ``width``; missing last components are 0."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    bound = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if bound < EXACT:
        return queries @ candidates.T
    return queries.astype(np.int64) @ candidates.astype(np.int64).T


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores, ties to smaller ids."""
    return np.lexsort((ids, -scores))[:top]


def score_lists(queries: pd.DataFrame, ids: np.ndarray, candidates: np.ndarray, top: int, slices: int) -> Iterator[tuple]:
    """For each query, its best candidates in one block as (query, candidate, score).

    Without cutoffs only the candidates with the best partial scores are
    resolved; with them, all that can reach the cutoff.
    """
    width = candidates.shape[1]
    rows = _matrix(queries["vector"].tolist(), width)
    cuts = np.linspace(0, width, slices + 1).astype(int)
    partial = [_products(rows[:, a:b], candidates[:, a:b]) for a, b in zip(cuts, cuts[1:])]
    for i, (query, cutoff) in enumerate(zip(queries["query_id"], queries["cutoff"])):
        if np.isnan(cutoff):
            # One more than asked for, as the query itself may be among them.
            last = max(0, len(ids) - top - 1)
            chosen = np.unique(np.concatenate([np.argpartition(p[i], last)[last:] for p in partial]))
        else:
            chosen = np.flatnonzero(np.any([p[i] >= cutoff / slices for p in partial], axis=0))
        chosen = chosen[ids[chosen] != query]
        scores = sum(p[i][chosen] for p in partial)
        if not np.isnan(cutoff):
            chosen, scores = chosen[scores >= cutoff], scores[scores >= cutoff]
        for at in _best(scores, ids[chosen], top):
            yield int(query), int(ids[chosen[at]]), int(scores[at])


def top_scores(queries: DataFrame, candidates: DataFrame, top: int = TOP, slices: int = SLICES) -> DataFrame:
    """Each query's ``top`` candidates by inner product: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers.
    Ties go to the smaller ``vec_id``; a vector is no candidate for itself.
    With fewer candidates, all are returned; without any, no rows. Rows that
    repeat a ``vec_id`` count as candidates each, but are asked for once.
    Rows without a ``vec_id`` could not be named in a result and take no part.
    """
    spark = queries.sparkSession
    queries = queries.where("vec_id IS NOT NULL").dropDuplicates(["vec_id"])
    candidates = candidates.where("vec_id IS NOT NULL")
    ship_package(spark)
    size = candidates.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = size["width"] or 0
    blocks = max(1, -(-size["n"] // CANDIDATE_BLOCK))
    held = candidates.select(F.pmod(hash_key("vec_id", "vector"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"),
                             "vec_id", "vector", F.lit(None).cast("double").alias("cutoff"))

    def search(asked: DataFrame) -> DataFrame:
        """Send the queries to every block of candidates and list what each block answers."""
        sent = asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                            F.lit(True).alias("asks"), "vec_id", "vector", "cutoff")

        def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            block, ids, vectors, matrix = None, [], [], None
            for batch in batches:
                # Each block's candidates come before its queries.
                for (number, asks), rows in batch.groupby(["block", "asks"]):
                    if number != block:
                        block, ids, vectors, matrix = number, [], [], None
                    if not asks:
                        ids += rows["vec_id"].tolist()
                        vectors += rows["vector"].tolist()
                        continue
                    if matrix is None:
                        matrix, known = _matrix(vectors, width), np.array(ids, dtype=np.int64)
                        vectors = []
                    if not len(known):
                        continue
                    for start in range(0, len(rows), QUERY_BLOCK):
                        part = rows.iloc[start:start + QUERY_BLOCK].rename(columns={"vec_id": "query_id"})
                        yield pd.DataFrame(score_lists(part, known, matrix, top, slices),
                                           columns=["query_id", "vec_id", "score"], dtype="int64")

        dealt = held.union(sent).repartition(blocks, "block").sortWithinPartitions("block", "asks")
        return dealt.mapInPandas(answer, "query_id long, vec_id long, score long")

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda lists: lists.withColumn("rank", F.row_number().over(best_first))
    lists = search(queries.withColumn("cutoff", F.lit(None).cast("double")))
    cutoffs = ranked(lists).where(F.col("rank") == top).select("query_id", F.col("score").cast("double").alias("cutoff"))
    # A query with fewer candidates than asked for has no cutoff: all can be among its results.
    aimed = queries.join(cutoffs, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "vector", F.coalesce("cutoff", F.lit(float("-inf"))).alias("cutoff"))
    return ranked(search(stored(aimed))).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    vectors = stored(read_corpus(spark, sf_dir, "embeddings").where(is_finite_vector("embedding"))
                     .select("vec_id", whole.alias("vector")))
    return top_scores(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
