"""Quality rules, toxicity and URL filters on small tables with odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from rebate_analytics.llm import quality, toxicity, url_filter

DOCUMENT = "doc_id long, text string, source string, kept string, n_words int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple[int, ...]:
    """The quality counts, the plain way."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated))


def plain(n: int, seed: int) -> str:
    return " ".join(f"word{(i * 7919 + seed * 104729) % 100003}" for i in range(n))


ODD_TEXTS = [None, "", " \t\n ", "one", "a b a b a b a", "same line\nsame line\n\n \nsame line", "é\u00a0x \u2003 y\x0bz",
             "a b c x a b c", plain(20_000, 1) + "\n" + plain(300, 1), "# $ % & | < > *", "🙂 " * 5]


def test_quality_counts_match_plain_counting(spark):
    docs = spark.createDataFrame([(i, text, None, "x", 1) for i, text in enumerate(ODD_TEXTS)], DOCUMENT)
    for row in quality.judge_documents(docs).collect():
        assert tuple(row[name] for name in quality.FEATURES) == counts(ODD_TEXTS[row["doc_id"]]), row


def test_quality_keeps_clean_and_drops_noisy_documents(spark):
    clean = [(i, plain(80 + i, i), "s", "mine", i) for i in range(60)]
    noisy = [(100 + i, plain(80, i).replace(" ", " ### "), "s", "mine", i) for i in range(10)]
    odd = [(200, None, None, None, None), (None, plain(90, 500), "s", "mine", 1), (1, plain(81, 1), "s", "mine", 1)]
    docs = spark.createDataFrame(clean + noisy + odd, DOCUMENT)
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema
    expected = [row for row in clean + odd[1:]]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_toxicity_is_learnt_from_labels_that_are_not_held_out(spark):
    """The insults are made up for the test."""
    texts = [(i, plain(40, i) + (f" you blorp{i % 3}!" if i % 4 == 0 else " you there")) for i in range(900)]
    docs = spark.createDataFrame([(i, t, "s", "x", 1) for i, t in texts] + [(5000, None, None, None, None), (5001, "", "s", "x", 1)], DOCUMENT)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts] + [(5002, None)], "doc_id long, toxic int")
    scored = {r["doc_id"]: r for r in toxicity.score_documents(docs, labels).collect()}
    assert len(scored) == 902
    held = [i for i, _ in texts if scored[i]["held_out"]]
    right = sum((scored[i]["score"] >= 0.7) == (i % 4 == 0) for i in held)
    assert len(held) > 200 and right / len(held) > 0.97
    assert 0 < scored[5000]["score"] == scored[5001]["score"] < 0.7
    civil = toxicity.keep_civil(docs, labels)
    assert civil.columns == docs.columns and 640 < civil.count() < 700
    assert toxicity.keep_civil(docs, labels.limit(0)).count() == 902


def test_toxicity_sample_is_filled_with_documents_at_hand(spark):
    docs = spark.createDataFrame([(i, plain(20, i), "s", "x", 1) for i in range(40)], DOCUMENT)
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(2000)], "doc_id long, toxic int")
    bias = toxicity.fit_toxicity(docs, labels, limit=40)[2]
    # The odds of 20 toxic documents in 40.
    assert bias == pytest.approx(math.log(20.1 / 20.9))


@pytest.mark.parametrize("url, host, path, rule", [
    ("HTTP://A.Example.NET/en/x?q=/fr/", "a.example.net", "/en/x", "example.net/en/"),
    ("https://net/de/", "net", "/de/", "net/"),
    ("https://planet/en/", "planet", "/en/", None),
    ("https://x.org?/fr/", "x.org", "", None),
    ("https://x.org/fr/#top", "x.org", "/fr/", "org/fr/"),
    ("x://a.net/p://b.org/fr/", "a.net", "/p://b.org/fr/", "net/"),
    ("no scheme", "", "", None), ("", "", "", None), (None, "", "", None),
])
def test_url_rules(spark, url, host, path, rule):
    pages = spark.createDataFrame([(1, url, "kept")], "page_id long, url string, rule string")
    row = url_filter.filter_urls(pages).first()
    assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
    assert row["verdict"] == url_filter.RULES.get(rule, "allow")


def test_url_model_judges_what_no_rule_decides(spark):
    """Blocked hosts are made up: long names full of digits."""
    bad = [(i, f"http://x{i * 7919 % 99991}-{i}-000{i}.bad.com/p{i}?a=1&b=2&c={i}") for i in range(300)]
    good = [(1000 + i, f"http://site.good.com/article/{chr(97 + i % 26)}") for i in range(300)]
    new = [(5000, "http://x123-99-00012345.other.com/p9?a=1&b=2&c=77"), (5001, "http://site.other.com/article/q")]
    pages = spark.createDataFrame(bad + good + new, "page_id long, url string")
    judged = url_filter.filter_urls(pages, {"bad.com/": "block", "good.com/": "allow"})
    verdicts = {r["page_id"]: r["verdict"] for r in judged.where("rule IS NULL").collect()}
    assert verdicts == {5000: "block", 5001: "allow"}


def test_url_model_tells_urls_of_a_rule_that_it_never_saw(spark):
    """Hosts to block are made up: long names full of digits. Every ending has rules of one kind only, but the last has both kinds of hosts."""
    bad = lambda i, end: f"http://x{i * 7919 % 99991}-{i}-000{i}.{end}/p{i}?a=1&b=2&c={i}"
    good = lambda i, end: f"http://site{chr(97 + i % 26)}.{end}/article/{chr(97 + i % 26)}"
    rows = [(i, bad(i, "one.com")) for i in range(300)] + [(1000 + i, good(i, "two.org")) for i in range(300)]
    rows += [(2000 + i, bad(i, "three.net") if i % 2 else good(i, "three.net")) for i in range(200)]
    judged = url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), {"one.com/": "block", "two.org/": "allow"})
    right = [(r["verdict"] == "block") == bool(r["page_id"] % 2) for r in judged.where("page_id >= 2000").collect()]
    assert sum(right) / len(right) > 0.95


def test_toxicity_trains_on_one_document_per_id(spark):
    docs = spark.createDataFrame([(7, plain(20, i), "s", "x", 1) for i in range(500)] + [(8, "one", "s", "x", 1)], DOCUMENT)
    labels = spark.createDataFrame([(7, 1), (7, 0), (8, 0)], "doc_id long, toxic int")
    # The odds of one toxic document in two.
    assert toxicity.fit_toxicity(docs, labels)[2] == pytest.approx(math.log(1.1 / 1.9))


def test_url_sample_has_each_url_once(spark):
    rows = [(f"http://x.org/{i}", *[float(i % 2)] * len(url_filter.FEATURES), float(i % 2)) for i in range(20)] * 30
    labelled = spark.createDataFrame(rows, ["url", *url_filter.FEATURES, "label"])
    assert url_filter.fit_trees(labelled, limit=20) is not None
