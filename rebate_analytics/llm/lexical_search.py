"""Ranked search by words: the exact best documents of each query, with few documents scored in full.

Documents are indexed in blocks. For every word a block knows the documents
that hold it and the most it adds to a score. For pairs of words of a query it
also knows the most that both add together, which is often less than the sum. Words whose
bounds together stay below the k-th best score so far cannot lift a document into
the result alone, so only documents with another word of the query are scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebate_analytics.llm.corpus import hash_key, read_corpus, ship_package, stored

TOP = 10
# Queries answered in one pass over the documents, about.
QUERIES_AT_ONCE = 2_000
# A term is a run of ASCII letters, digits and characters beyond ASCII; only A to Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
# A score is in whole numbers: the weight of a term times its count, saturated and scaled.
UNIT, SATURATION = 1_000_000_000, 8


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


class Query(NamedTuple):
    """A query's terms as index numbers, in pairs from the commonest on; a last odd one is paired with itself."""

    item: int
    pairs: list[tuple[int, int]]


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """The weight of terms by the number of documents that hold them."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], dtype=np.int64)


class Block:
    """The postings of some documents: what each term, and each pair of terms, adds to their scores at most."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, terms: list[bytes], counts: list[bytes],
                 weights: np.ndarray, mean: tuple[int, int], pairs: list[tuple[int, int]]):
        documents, words = mean
        self.ids = ids
        term = np.frombuffer(b"".join(terms), "<u4").astype(np.int64)
        count = np.frombuffer(b"".join(counts), "<u4").astype(np.int64)
        place = np.repeat(np.arange(len(ids)), [len(x) // 4 for x in terms])
        long_text = 10 + 90 * lengths.astype(np.int64) * documents // words
        impact = weights[term] * (UNIT * count // (1000 * count + SATURATION * long_text[place]))
        order = np.argsort(term, kind="stable")
        edges = np.searchsorted(term[order], np.arange(len(weights) + 1))
        place, impact = place[order], impact[order]
        self.places = [place[a:b] for a, b in zip(edges, edges[1:])]
        self.impacts = [impact[a:b] for a, b in zip(edges, edges[1:])]
        most = [int(x.max(initial=0)) for x in self.impacts]
        # Where both terms meet, their impacts add up; elsewhere one of them stands alone.
        self.bounds = {}
        held, row = None, np.zeros(len(ids), dtype=np.int64)
        for a, b in sorted(set(pairs)):
            if a != held:
                row[:] = 0
                row[self.places[a]] = self.impacts[a]
                held = a
            both = int((row[self.places[b]] + self.impacts[b]).max(initial=0)) if a != b else 0
            self.bounds[a, b] = max(most[a], both)

    def search(self, query: Query, cutoff: int) -> tuple[np.ndarray, np.ndarray]:
        """The scores and ids of all documents that score at least ``cutoff``, which must be above 0."""
        pairs = sorted((self.bounds[pair], pair) for pair in query.pairs)
        reach = np.cumsum([bound for bound, _ in pairs])
        # The first pairs together stay below the cutoff: they only add to documents found by others.
        spare = int(np.searchsorted(reach, cutoff))
        scores = np.zeros(len(self.ids), dtype=np.int64)
        for _, pair in pairs[spare:]:
            for term in set(pair):
                scores[self.places[term]] += self.impacts[term]
        found = np.flatnonzero(scores)
        for at in reversed(range(spare)):
            found = found[scores[found] + reach[at] >= cutoff]
            if not len(found):
                break
            for term in set(pairs[at][1]):
                places = self.places[term]
                if len(places):
                    near = np.minimum(np.searchsorted(places, found), len(places) - 1)
                    scores[found] += np.where(places[near] == found, self.impacts[term][near], 0)
        found = found[scores[found] >= cutoff]
        return scores[found], self.ids[found]


def _index(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of terms ``n`` and the known ``terms`` with their ``counts`` of every text with a term."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    @F.pandas_udf("n long, terms binary, counts binary")
    def index(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = terms_of(text)
                numbers = np.array([x for x in map(shared.value.get, words) if x is not None], dtype=np.uint32)
                terms, counts = np.unique(numbers, return_counts=True)
                rows.append((len(words), terms.tobytes(), counts.astype("<u4").tobytes()))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return docs.select("doc_id", index("text").alias("found")).select("doc_id", "found.*").where("n > 0")


def _documents_holding(index: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each of the known terms."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"]), "<u4"), minlength=terms)
        yield pd.DataFrame({"term": np.arange(terms), "documents": total}).query("documents > 0")

    holding = np.zeros(terms, dtype=np.int64)
    found = index.select("terms").mapInPandas(count, "term long, documents long").groupBy("term").agg(F.sum("documents"))
    # One row per term of the queries in this pass.
    for term, documents in found.collect():
        holding[term] = documents
    return holding


def _search_pass(docs: DataFrame, queries: dict[int, set[bytes]], top: int) -> DataFrame:
    """The best documents of each task for each query: ``item``, ``doc_id``, ``score``."""
    known = {term: number for number, term in enumerate(sorted(set().union(*queries.values())))}
    index = stored(_index(docs, known))
    documents, words = index.agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = _documents_holding(index, len(known))
    weights = term_weights(documents, holding)
    plans = []
    for item, terms in queries.items():
        common = sorted((known[term] for term in terms if holding[known[term]]), key=lambda term: (-holding[term], term))
        plans.append(Query(item, [tuple(sorted((a, b))) for a, b in zip(common[::2], [*common[1::2], *common[-1:]])]))
    shared = docs.sparkSession.sparkContext.broadcast((weights, (documents, words or 1), plans))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, mean, plans = shared.value
        pairs = [pair for plan in plans for pair in plan.pairs]
        best = {plan.item: (np.empty(0, np.int64), np.empty(0, np.int64)) for plan in plans}
        for batch in batches:
            if batch.empty:
                continue
            block = Block(batch["doc_id"].to_numpy(), batch["n"].to_numpy(), list(batch["terms"]), list(batch["counts"]), weights, mean, pairs)
            for plan in plans:
                scores, ids = best[plan.item]
                found = block.search(plan, int(scores[-1]) if len(scores) == top else 1)
                scores, ids = np.concatenate([scores, found[0]]), np.concatenate([ids, found[1]])
                order = np.lexsort((ids, -scores))[:top]
                best[plan.item] = scores[order], ids[order]
        for item, (scores, ids) in best.items():
            if len(scores):
                yield pd.DataFrame({"item": item, "doc_id": ids, "score": scores})

    return index.where("doc_id IS NOT NULL").mapInPandas(search, "item long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents with a score above 0 for every ``item_id`` of ``queries``: ``rank``, ``doc_id``, ``score``.

    Equal scores rank by ``doc_id``. Null and empty texts have no terms: such a
    query finds nothing. Rows of one ``item_id`` form one query; rows without one are left
    out. A document without an id counts in the statistics and is not ranked; repeated rows are ranked each.
    """
    ship_package(docs.sparkSession)
    asked = queries.where("item_id IS NOT NULL").select("item_id", "text")
    passes = -(-asked.count() // QUERIES_AT_ONCE)
    ranked = None
    for number in range(passes):
        terms: dict[int, set[bytes]] = {}
        # About QUERIES_AT_ONCE rows.
        for item, text in asked.where(hash_key("item_id") % passes == number).collect():
            terms.setdefault(item, set()).update(terms_of(text))
        if any(terms.values()):
            found = _search_pass(docs, terms, top)
            ranked = found if ranked is None else ranked.unionByName(found)
    if ranked is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select(F.col("item").alias("item_id"), "rank", "doc_id", "score"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search_documents(read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "benchmark"))
