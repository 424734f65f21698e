"""Programs that run side by side: what each paid meanwhile, and how little is looked up for it."""

from __future__ import annotations

import datetime
import decimal

import pytest

from rebate_analytics.plans import programs
from rebate_analytics.sources.schemas import SCHEMAS

DAY = datetime.date
# Program 1 ends, 2 and 4 do not, and 3 has a contract to itself.
PROGRAMS = [{"program_sk": 11, "program_id": 1, "contract_id": 7, "start_date": DAY(2024, 1, 1), "end_date": DAY(2024, 6, 30)},
            {"program_sk": 21, "program_id": 2, "contract_id": 7, "start_date": DAY(2024, 3, 1)},
            {"program_sk": 31, "program_id": 3, "contract_id": 8, "start_date": DAY(2024, 1, 1)},
            {"program_sk": 41, "program_id": 4, "contract_id": 7, "start_date": DAY(2024, 7, 1)},
            {"program_sk": 51, "contract_id": None, "program_id": 5, "start_date": DAY(2024, 1, 1)}]
DAYS = [DAY(2024, 1, 10), DAY(2024, 2, 29), DAY(2024, 3, 1), DAY(2024, 6, 30), DAY(2024, 7, 1), DAY(2024, 12, 31), None]


@pytest.fixture()
def data_dir(spark, tmp_path):
    """Programs 1, 2, 3 and none pay 1 on the first day, 2 on the second, 4 on the third and so on; each line comes twice."""
    lines = [{"payout_line_id": 10 * of + i, "invoice_id": i, "program_id": of or None, "total_payout": decimal.Decimal(2 ** i)}
             for of in range(4) for i in range(len(DAYS))]
    lines += [{"payout_line_id": 98, "invoice_id": 2, "program_id": 1}, {"payout_line_id": 99, "program_id": 1, "total_payout": decimal.Decimal(500)}]
    tables = {"scan_program": PROGRAMS, "payout_line": lines * 2,
              "customer_invoice": [{"invoice_id": i, "invoice_date": day} for i, day in enumerate(DAYS)]}
    for name, rows in tables.items():
        values = [tuple(row.get(column) for column in SCHEMAS[name].fieldNames()) for row in rows]
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_payouts_count_within_the_overlap(spark, data_dir):
    got = {tuple(row) for row in programs.overlapping_programs(spark, data_dir).collect()}
    assert got == {(7, 1, 2, DAY(2024, 3, 1), DAY(2024, 6, 30), 4 + 8, 4 + 8), (7, 2, 4, DAY(2024, 7, 1), None, 16 + 32, 0)}


def test_only_totals_of_days_asked_for_are_looked_up(spark, data_dir, monkeypatch):
    known = []

    def watched(facts, versions, *args, **kwargs):
        known.extend(versions.select("of", "day").collect())
        return join(facts, versions, *args, **kwargs)

    join = programs.as_of_join
    monkeypatch.setattr(programs, "as_of_join", watched)
    programs.overlapping_programs(spark, data_dir).collect()
    first, last, later = DAY(2024, 2, 29), DAY(2024, 6, 30), programs.NEVER
    assert set(map(tuple, known)) == {(1, first), (1, last), (2, first), (2, last), (2, later), (4, last), (4, later)}
