"""Supplier groups, approval paths and stored sketches against plain versions."""

from __future__ import annotations

import datetime
import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from compare import duck
from rebate_analytics.plans import approval_paths, fund_use, spelling, summaries
from test_ordered_and_spelling import errors


def plain_groups(rows: list[tuple]) -> set[tuple]:
    forms = {name: " ".join(name.split()).lower() for name, _ in rows if name and name.strip()}
    group = {form: {form} for form in forms.values()}
    for a, b in itertools.combinations(sorted(group), 2):
        if group[a] is not group[b] and 5 * errors(a, b) <= max(len(a), len(b)):
            group[a] |= group[b]
            for member in group[a]:
                group[member] = group[a]
    ids = defaultdict(set)
    for name, supplier in rows:
        if name in forms and supplier is not None:
            ids[min(group[forms[name]])].add(supplier)
    return {(name, min(group[form]), sum(f in group[form] for f in forms.values()), len(ids[min(group[form])]))
            for name, form in forms.items()}


def test_supplier_groups_equal_comparing_all_names(spark, odd_dir):
    got = spelling.supplier_identity_groups(spark, odd_dir)
    _, rows = duck(odd_dir, "SELECT supplier_name, supplier_id FROM supplier_site UNION SELECT supplier_name, supplier_id FROM erp_import")
    assert got.columns == ["supplier_name", "group_name", "names", "supplier_ids"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_groups(rows))


def test_names_are_joined_by_chains(spark):
    """Names made up for the test."""
    rows = [("Aurora  Creek\tWines", 1), ("AURORA CREEK WINES ", 2), ("Aurora Crek Wine", None), ("aurora crek vine", 3), (None, 4), (" \t", 5),
            ("Blue", 6), ("Blu", 6), ("Éclair Estates", 7), ("ÉCLAIR ESTATE", 7)]
    got = spelling.identity_groups(spark.createDataFrame(rows, "supplier_name string, supplier_id long"))
    assert {tuple(r) for r in got.collect()} == plain_groups(rows)
    assert spelling.identity_groups(spark.createDataFrame([], "supplier_name string, supplier_id long")).count() == 0


def follows(path: tuple, steps: list) -> bool:
    left = iter(steps)
    return all(step in left for step in path)


def test_paths_equal_counting_subsequences(spark):
    draw = random.Random(9)
    day = datetime.datetime(2024, 1, 1)
    rows = []
    for allowance in range(120):
        for role in draw.sample(approval_paths.ROLES, draw.randint(0, 5)):
            at = draw.choice([None, day, day + datetime.timedelta(draw.randrange(4))])
            rows += [(allowance, role, draw.choice(["A", "A", "A", "D", "P", "a", None]), at)] * draw.choice([1, 1, 2])
    rows += [(5, "XX", "A", day), (5, None, "A", day)]
    got = approval_paths.frequent_paths(approval_paths.decision_steps(
        spark.createDataFrame(rows, "allowance_id long, role string, decision string, decided_at timestamp_ntz")), 0.02)
    steps = defaultdict(set)
    for allowance, role, decision, at in rows:
        if at and role in approval_paths.ROLES and decision in ("A", "D"):
            steps[allowance].add((at, approval_paths.ROLES.index(role), decision, f"{role} {decision}"))
    ordered = [[s[-1] for s in sorted(found)] for found in steps.values()]
    candidates = {path for found in ordered for n in range(1, len(found) + 1) for path in itertools.combinations(found, n)}
    counts = Counter({path: sum(follows(path, found) for found in ordered) for path in candidates})
    expected = {(" > ".join(path), len(path), n, n / len(ordered)) for path, n in counts.items() if n / len(ordered) >= 0.02}
    assert {tuple(r) for r in got.collect()} == expected and any(size > 2 for _, size, *_ in expected)


def test_stored_sketches_answer_ranges_within_their_bound(spark, mid_dir):
    got = summaries.stored_payout_sketches(spark, mid_dir, months=5).collect()
    _, lines = duck(mid_dir, """SELECT i.site_id, i.budget_month // 100 * 12 + i.budget_month % 100, l.total_payout
        FROM (SELECT DISTINCT * FROM payout_line) l JOIN customer_invoice i ON i.invoice_id = l.invoice_id WHERE total_payout IS NOT NULL""")
    by_month = defaultdict(list)
    for site, month, payout in lines:
        by_month[site, month].append(payout)
    assert len(got) == len(by_month)
    for row in got:
        end = row["budget_month"] // 100 * 12 + row["budget_month"] % 100
        values = [v for month in range(end - 4, end + 1) for v in by_month.get((row["site_id"], month), [])]
        n = len(values)
        assert row["lines"] == n
        for rank, found in ((0.5, row["p50"]), (0.95, row["p95"])):
            assert min(values) <= found <= max(values)
            assert sum(v < found for v in values) <= (rank + 0.01) * n + 1
            assert sum(v <= found for v in values) >= (rank - 0.01) * n - 1


def test_funds_are_used_oldest_first(spark):
    day = datetime.date(2024, 1, 1)
    payments = spark.createDataFrame(
        [("7", 1, "50.00", day), ("7", 2, "70.00", day), ("7", 3, "30.00", day + datetime.timedelta(1)), ("8", 4, "5.00", day), (None, 5, "1.00", day)],
        "supplier_no string, ledger_id long, payment string, check_date date").withColumn("payment", spark_decimal("payment"))
    funds = spark.createDataFrame([("7", 11, "new", "60.00", 2), ("7", 10, "old", "50.00", 1), ("9", 12, "idle", "9.00", 1)],
                                  "supplier_no string, import_id long, fund_desc string, fund_amount string, created_at int")
    got = fund_use.charge_oldest_first(payments, funds.withColumn("fund_amount", spark_decimal("fund_amount")))
    assert {(r["ledger_id"], r["fund_desc"], float(r["amount"])) for r in got.collect()} == {
        (1, "old", 50), (2, "new", 60), (2, None, 10), (3, None, 30), (4, None, 5), (5, None, 1)}


def spark_decimal(column: str):
    return F.col(column).cast("decimal(18,2)")
