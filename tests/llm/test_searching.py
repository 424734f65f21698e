"""Secrets, the trie of conversations and ranked search against plain versions, with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from rebate_analytics.llm import lexical_search, prefix_trie, secret_scan

DOCUMENT = "doc_id long, text string, spans string, n int"

# Made-up credentials.
KEY = "AKIA" + "Q7X2" * 4
TOKEN = "k3Jx9QmZ7vLp2RtWcY8sNfB4hGdU6aEo"
TEXTS = [
    None, "", "  ", f"pässword=x password = 'hunter22' then {KEY}.", "token: secret=abcdef token: token: abcdefgh",
    "API_KEY:abc apikey=abcdefg passwd \t=nothing1", "é" * 40 + "deadbeef" * 3 + "g" + "deadbeef" * 2 + "0123456",
    f"see {TOKEN} and {'a' * 30} and {'1234567890' * 3}", "AKIAQ " + "AKIA" * 5, "𝒳 secret=𝒳𝒳 secret=abc123 " * 3,
]
BASE = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20), "hex": (re.compile(r"[0-9a-f]+"), 0, 24)}


def known_spans(text: str | None) -> list[tuple[str, int, int]]:
    found = [(kind, *m.span()) for kind, (form, group, least) in BASE.items()
             for m in form.finditer(text or "") if len(m[group]) >= least]
    return sorted(found, key=lambda span: (span[1], list(BASE).index(span[0])))


def test_known_forms_match_plain_search(spark):
    texts = TEXTS + ["word " * 50_000 + "token=abcdef" + " word" * 50_000]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)] + [(3, TEXTS[3], None, None)], DOCUMENT)
    rows = secret_scan.find_secrets(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        spans = [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["kind"] != "random"]
        assert spans == known_spans(texts[row["doc_id"]]), row
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_random_strings_are_told_from_language(spark):
    """Random strings of three encodings among long words and numbers, all made up."""
    draw = random.Random(5)
    syllables = ["ver", "ein", "heit", "keit", "tion", "ment", "and", "the", "er", "lich"]
    alphabets = ["0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", secret_scan.ENCODINGS[3]]
    rows = []
    for i in range(600):
        word = "".join(draw.choices(syllables, k=9))
        text = word.title() if i % 2 else word + "-" + word
        if i % 3 == 0:
            text += " " + "".join(draw.choices(alphabets[i // 3 % 3], k=draw.randint(20, 60)))
        rows.append((i, text, None, None))
    found = {r["doc_id"]: r["spans"] for r in secret_scan.find_secrets(spark.createDataFrame(rows, DOCUMENT)).collect()}
    caught = sum(any(s["start"] > rows[i][1].index(" ") for s in found[i]) for i in range(0, 600, 3))
    false = sum(len(found[i]) for i in range(600) if i % 3)
    assert caught > 180 and false <= 6


def test_randomness_of_random_strings_is_spread_evenly():
    draw = random.Random(3)
    for alphabet in secret_scan.ENCODINGS:
        scores = [secret_scan.randomness("".join(draw.choices(alphabet, k=40))) for _ in range(500)]
        assert 0.4 < np.median(scores) < 0.65 and np.quantile(scores, 0.1) > 0.03
    assert secret_scan.randomness("notarandomstringbutmanywords") < 0.01 > secret_scan.randomness("a" * 40)
    assert secret_scan.randomness("31415926535897932384626433") == secret_scan.randomness("=" * 30) == 0


def plain_trie(rows: list[tuple]) -> set[tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    original = {conv: [turn[2:] for turn in sorted(found)] for conv, found in turns.items()}
    members = defaultdict(list)
    for conv, own in original.items():
        h = crc32(str(conv).encode()) % 6
        rebuilt = original.get(conv - conv % 100, [])[:h] + own[h:]
        for depth in range(len(rebuilt) + 1):
            members[tuple(rebuilt[:depth])].append((conv, len(rebuilt)))
    nodes = set()
    for prefix, found in members.items():
        below = [x for x in members if x[:len(prefix)] == prefix]
        parents = {x[:-1] for x in below if x}
        ends = sorted(conv for conv, size in found if size == len(prefix))
        nodes.add((min(found)[0], len(prefix), min(members[prefix[:-1]])[0] if prefix else None, len(found),
                   sum(len(x) == len(prefix) + 1 for x in below), sum(x not in parents for x in below),
                   sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
                   hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return nodes


def trie_of(spark, rows: list[tuple]) -> list[tuple]:
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, name string, at int")
    return [tuple(r) for r in prefix_trie.build_trie(*prefix_trie.with_shared_openings(
        prefix_trie.ordered_turns(conversations))).collect()]


def test_trie_matches_plain_prefixes(spark, monkeypatch):
    """Chat turns made up for the test, with copies, a long conversation, gaps, ties and nulls."""
    monkeypatch.setattr(prefix_trie, "PIECE", 3)
    draw = random.Random(11)
    rows = [(conv, turn, draw.choice(["user", None]), draw.choice(["a", "bb", "ccc", "", None]))
            for conv in [*range(0, 30), *range(100, 108), 205, 399] for turn in range(draw.randint(1, 7))]
    rows += [(500 + i, turn, "user", "same") for i in range(20) for turn in range(6)]
    rows += [(7, 100 + i, "user", f"long {i % 3}") for i in range(45)]
    rows += [(3, None, "user", "first"), (3, 1, "x", "tie"), (3, 1, "x", "tie"), (3, 1, "w", "tie"), (None, 1, "user", "lost")]
    got = trie_of(spark, [(*row, "x", 1) for row in rows])
    assert len(got) == len(set(got)) and set(got) == plain_trie(rows)


def test_trie_of_few_turns(spark):
    assert trie_of(spark, []) == []
    # Conversation 205 has no first of its group to open with, and fewer turns than it would take from there.
    lone = next(conv for conv in range(201, 300) if crc32(str(conv).encode()) % 6 > 0)
    empty = hashlib.sha256(str(lone).encode()).hexdigest()
    assert trie_of(spark, [(lone, 0, "user", "hello", None, None)]) == [(lone, 0, None, 1, 0, 1, 0, empty)]


def plain_search(docs: list[tuple], queries: list[tuple]) -> list[tuple]:
    def split(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    terms = [(doc, Counter(split(text))) for doc, text in docs]
    terms = [(doc, found) for doc, found in terms if found]
    n_docs, words = len(terms), sum(found.total() for _, found in terms)
    df = Counter(term for _, found in terms for term in found)
    result = []
    for item in {item for item, _ in queries}:
        wanted = {term for other, text in queries if other == item for term in split(text)}
        scores = []
        for doc, found in terms:
            m = 100 - 90 + 90 * found.total() * n_docs // words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 8 * m))
                        for t in wanted & set(found))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    return sorted(result)


@pytest.mark.parametrize("at_once", [2_000, 4])
def test_search_matches_scoring_everything(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    draw = random.Random(2)
    vocabulary = [f"w{int(draw.paretovariate(0.7)) % 400}" for _ in range(5000)] + ["É", "ß1", "Ünder_score", "x-y"]
    docs = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([1, 5, 40, 300])))) for i in range(700)]
    docs += [(900 + i, docs[5][1]) for i in range(30)] + [(1000, None), (1001, ""), (1002, " .,;"), (None, "w1 w2"), (1003, "W1 " * 30_000)]
    queries = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([1, 2, 7, 30])))) for i in range(15)]
    queries += [(50, None), (51, ""), (52, "unheardof"), (53, docs[5][1]), (54, "w1"), (54, "w2 w1"), (55, "W1 É É")]
    table = spark.createDataFrame([(i, text, "x", 1) for i, text in docs], "doc_id long, text string, item_id string, n int").repartition(3)
    asked = spark.createDataFrame([(*q, "x") for q in queries], "item_id long, text string, doc_id string")
    with_small_batches = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        got = sorted(map(tuple, lexical_search.search_documents(table, asked).collect()))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", with_small_batches)
    assert got == plain_search(docs, queries)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "two")], "item_id long, text string")
    assert lexical_search.search_documents(docs, asked.limit(0)).count() == 0
    assert lexical_search.search_documents(docs.limit(0), asked).count() == 0
    assert [r["doc_id"] for r in lexical_search.search_documents(docs, asked).collect()] == [1]
