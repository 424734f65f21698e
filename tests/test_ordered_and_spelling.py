"""Operators that look back along an order or match spellings, against plain versions."""

from __future__ import annotations

import random

import pytest

from rebate_analytics.operators.groups import connected_groups
from rebate_analytics.operators.ordered import as_of_join, running_total
from rebate_analytics.operators.spelling import alike_pairs, one_error_pairs


def hot_rows(count: int) -> list[tuple]:
    """Two thirds of the rows have one key; some keys, times and values are missing."""
    draw = random.Random(1)
    keys = ["hot"] * 8 + ["a", "b", "c", None]
    return [(draw.choice(keys), draw.choice([None, *range(200)]), i, draw.choice([None, 1, 2, 30])) for i in range(count)]


def test_running_total_of_a_hot_key(spark):
    rows = hot_rows(1500)
    df = spark.createDataFrame(rows, "k string, at int, id int, v long")
    got = {r["id"]: r["total"] for r in running_total(df, ["k"], ["at", "id"], "v", "total").collect()}
    expected, sums = {}, {}
    for k, _, i, v in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        sums[k] = sums.get(k) if v is None else sums.get(k, None) or 0
        sums[k] = sums[k] if v is None else sums[k] + v
        expected[i] = sums[k]
    assert got == expected


def test_rows_are_not_shuffled_to_get_what_earlier_pieces_carry(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.createDataFrame(hot_rows(1500), "k string, at int, id int, v long")
        plan = running_total(df, ["k"], ["at", "id"], "v", "total")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_as_of_join_finds_the_last_version(spark):
    facts, versions = hot_rows(1200), hot_rows(80)
    df = spark.createDataFrame(facts, "k string, at int, id int, v long")
    known = spark.createDataFrame(versions, "k string, at int, version int, v long")
    got = as_of_join(df, known, ["k"], "at", {"found": "version"}, latest=["version"])
    assert got.columns == ["k", "at", "id", "v", "found"]

    def last(k, at):
        earlier = [(t, version) for key, t, version, _ in versions if key == k and t is not None and t <= at] if k and at is not None else []
        return max(earlier)[1] if earlier else None

    assert {r["id"]: r["found"] for r in got.collect()} == {i: last(k, at) for k, at, i, _ in facts}
    assert as_of_join(df, known.limit(0), ["k"], "at", {"found": "version"}).where("found IS NOT NULL").count() == 0


@pytest.mark.parametrize("kind", ["string", "long"])
def test_connected_groups(spark, kind):
    draw = random.Random(8)
    name = (lambda i: f"n{i:04}") if kind == "string" else (lambda i: i)
    links = [(draw.randrange(600), draw.randrange(600)) for _ in range(330)] + [(i, i + 1) for i in range(700, 790)]
    root = {i: i for pair in links for i in pair}
    for _ in root:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= (root[a], root[b]) != (low, low)
            root[a] = root[b] = low
        if not changed:
            break
    df = spark.createDataFrame([(name(a), name(b)) for a, b in links], f"a {kind}, b {kind}")
    linked = {i for a, b in links if a != b for i in (a, b)}
    assert sorted(map(tuple, connected_groups(df).collect())) == sorted((name(i), name(root[i])) for i in linked)


def errors(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def mistyped(draw: random.Random, text: str, count: int) -> str:
    for _ in range(count):
        at = draw.randrange(len(text) + 1)
        text = text[:at] + draw.choice(["", "a", "b", "é", "𝒳"]) + text[at + draw.randrange(2):]
    return text


def test_alike_pairs_equal_comparing_all(spark):
    draw = random.Random(4)
    texts = {"", "a", "ab", "abcd", "abcde", "abcdf", "bcde"}
    for size in [4, 5, 6, 9, 10, 14, 15, 19, 24, 25, 31, 42]:
        for _ in range(4):
            text = "".join(draw.choices("abcde ", k=size))
            texts |= {text} | {mistyped(draw, text, draw.randint(1, size // 4 + 1)) for _ in range(6)}
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "name string")
    got = [frozenset(r) for r in alike_pairs(df, "name").collect()]
    expected = {frozenset((a, b)) for a in texts for b in texts if a < b and 5 * errors(a, b) <= max(len(a), len(b))}
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 100


def test_one_error_pairs_equal_comparing_all(spark):
    draw = random.Random(6)
    texts = [(draw.choice([1, 2, None]), mistyped(draw, text, draw.randrange(3))) for text in ["aab", "abab", "INV100", "é1"] for _ in range(40)]
    df = spark.createDataFrame(texts, "amount int, ref string")
    expected = {(k, a, b) for k, a in texts for other, b in texts if k == other and k is not None and a and b and a < b and errors(a, b) == 1}
    assert sorted(map(tuple, one_error_pairs(df, "ref", ["amount"]).collect())) == sorted(expected)
