"""SimHash groups and vector search against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from rebate_analytics.llm import sharding, simhash, vector_search

DOCUMENT = "doc_id long, text string, root string"


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\u00a0", "\x00").split()
    words = [w.replace("\x00", "\u00a0") for w in words]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict) -> dict:
    groups = {i: {i} for i in prints}
    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= 3 and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[j]:
                    groups[k] = groups[i]
    return {i: min(group) for i, group in groups.items()}


def test_groups_match_all_pairs(spark):
    random.seed(5)
    texts = [None, "", " \n", "One", "one", "one two", "a\u00a0b c", "x " * 3000]
    for _ in range(25):
        words = [f"w{random.randrange(5000)}" for _ in range(random.choice([30, 200, 800]))]
        for _ in range(random.choice([1, 2, 6])):
            texts.append(" ".join(words))
            words[random.randrange(len(words))] = "changed"
    docs = spark.createDataFrame([(i, text, "mine") for i, text in enumerate(texts)], DOCUMENT)
    prints = {i: plain_fingerprint(text) for i, text in enumerate(texts)}
    expected = plain_groups(prints)
    found = {r["doc_id"]: r for r in simhash.group_documents(docs).collect()}
    assert {i: r["fingerprint"] & (1 << 64) - 1 for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == expected
    repeated = docs.union(docs.limit(3)).union(spark.createDataFrame([(None, "no id", "mine")] * 2, DOCUMENT))
    kept = simhash.keep_one_of_each(repeated)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(expected.values()))
    assert kept.where("doc_id IS NULL").count() == 1
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_rows_without_an_id_are_dropped_like_others(spark):
    copied, alone = (" ".join(f"{name}{i}" for i in range(50)) for name in ("copied", "alone"))
    rows = [(None, copied, "a"), (7, copied, "b"), (9, copied, "c"), (None, alone, "d"), (None, alone, "e"), (None, alone, "e")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, alone), (7, copied)]


def test_full_tiles_are_cut_and_chains_connected(spark, monkeypatch):
    """Fingerprints made so that each differs from the next in two bits, with all bits of a chain in one quarter or spread."""
    monkeypatch.setattr(simhash, "TILE", 4)
    chain, value = [], 0b0101010101010101
    for step in range(40):
        chain.append(value - (1 << 63) if step % 2 else value)
        value ^= 0b11 << (step * 5 % 60)
    prints = {v: v & (1 << 64) - 1 for v in {*chain, *range(40)}}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in prints], "fingerprint long"))
    roots = {r["node"]: r["root"] for r in simhash.connected_groups(links).collect()}
    assert {v: roots.get(v, v) for v in prints} == plain_groups(prints)


def test_search_is_exact_with_ties_and_copies(spark):
    rng = np.random.default_rng(3)
    rows = rng.integers(-60, 60, (300, 6)).tolist() + [[9, 9, 9, 9, 9, 9]] * 60 + [[0] * 6]
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, vector array<long>")
    found = vector_search.top_scores(vectors.where("vec_id % 20 = 0"), vectors)
    expected = set()
    for q in range(0, len(rows), 20):
        scores = sorted((-int(np.dot(rows[q], row)), i) for i, row in enumerate(rows) if i != q)
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:20])}
    assert {tuple(r) for r in found.collect()} == expected
    assert vector_search.top_scores(vectors.limit(3), vectors.limit(3)).count() == 6
    assert vector_search.top_scores(vectors.limit(0), vectors.limit(0)).count() == 0


def test_search_skips_broken_vectors(spark):
    rows = [(0, [1.0, 0.5]), (1, [None, 1.0]), (2, [float("nan"), 1.0]), (3, [float("inf"), 0.0]), (4, None), (5, [-0.01, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [r["vec_id"] for r in vectors.where(vector_search.is_finite_vector("embedding")).collect()] == [0, 5]


def test_near_duplicates_of_rows_with_maps(spark):
    docs = spark.createDataFrame([(i, "one two three four " * 5, {"n": i % 2}, [{"a": 1}]) for i in (4, 3, 3)] + [(9, "other", None, None)],
                                 "doc_id long, text string, meta map<string,int>, more array<map<string,int>>")
    assert sorted((r["doc_id"], r["meta"]) for r in simhash.keep_one_of_each(docs).collect()) == [(3, {"n": 1}), (9, None)]


def test_vectors_without_an_id_take_no_part(spark):
    big = 2 ** 60 + 1
    rows = spark.createDataFrame([(1, [1, 2]), (None, [100, 100]), (big, [3, 3]), (2, [1, 0])], "vec_id long, vector array<long>")
    found = vector_search.top_scores(rows, rows, top=1).collect()
    assert {(r["query_id"], r["vec_id"], r["score"]) for r in found} == {(1, big, 9), (2, big, 3), (big, 1, 9)}


def test_null_and_empty_texts_share_a_shard(spark):
    rows = [(i, f"text {i}" * 20) for i in range(300)] + [(1000 + i, None if i % 2 else "") for i in range(6)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8)
    assert placed.where("doc_id >= 1000").select("shard").distinct().count() == 1
