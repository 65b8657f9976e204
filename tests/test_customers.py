"""Returns, baskets, cohorts and restated files against reference SQL, and their laws.

Invoices made here are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from salescast.operators import customers as ops
from salescast.operators.clean import clean_sales
from salescast.plans import customers, restatements
from salescast.plans import sales_sql as sql
from tests.conftest import tables_root
from tests.oracle import assert_matches_sql

CASES = [
    (customers.match_returns, sql.MATCH_RETURNS_SQL),
    (customers.basket_pairs, sql.BASKET_PAIRS_SQL),
    (customers.cohort_retention, sql.COHORT_RETENTION_SQL),
    (restatements.restated_daily_sales, sql.RESTATED_DAILY_SALES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, query, folder):
    tables = os.path.join(tables_root(), folder)
    assert_matches_sql(job(spark, tables), tables, query)


LINES = "InvoiceNo string, StockCode string, Quantity string, InvoiceDate string, UnitPrice string, CustomerID long, source_file string, version int"


def _line(file, day, quantity="1", invoice="1", version=0, code="A", time="10:00", customer=7):
    return (invoice, code, quantity, f"2024-03-{day:02} {time}:00", "2.5", customer, file, version)


def test_latest_strictly_earlier_sale_is_taken(spark):
    lines = [
        _line("f", 1, "2", "9"), _line("f", 2, "1", "b"), _line("f", 2, "1", "a", code=" a "), _line("f", 2, "1", None),
        _line("f", 2, "-1", "C1"), _line("f", 3, "-1", "C2", code="a\t"), _line("f", 3, "-1", "C2", code="a\t"),
        _line("f", 4, "5", None), _line("f", 5, "-2", "C3"), _line("f", 5, "-2", "C4", customer=None), _line("f", 5, "-2", "C5", code="B"),
    ]
    found = ops.match_returns(clean_sales(spark.createDataFrame(lines, LINES))).collect()
    got = sorted((r.InvoiceNo, r.sale_invoice, r.sold_at and r.sold_at.day) for r in found)
    assert got == [("C1", "9", 1), ("C2", "a", 2), ("C2", "a", 2), ("C3", None, 4), ("C4", None, None), ("C5", None, None)]


def _daily(spark, store):
    return [(r.date.day, r.daily_revenue, r.num_transactions) for r in restatements.read_daily(spark, store).orderBy("date").collect()]


def test_versions_replace_files_in_any_order_and_only_once(spark, scratch_dir):
    first = [_line("a", 1), _line("a", 2, invoice="2"), _line("b", 2, "3", "3"), _line("b", 4)]
    later = [_line("a", 2, "4", "2", 1), _line("b", 2, "1", "3", 1), _line("b", 2, "2", "3", 2), _line("c", 3, version=1), _line("b", 4, "0", version=2)]
    frame = lambda rows: spark.createDataFrame(rows, LINES)
    results = []
    for name, batches in {"whole": [later], "reversed": [[r for r in later if r[-1] == v] for v in (2, 1)], "again": [later, later]}.items():
        store = os.path.join(scratch_dir, name)
        restatements.merge_versions(spark, store, frame(first))
        assert _daily(spark, store) == [(1, 2.5, 1), (2, 10.0, 2), (3, 0.0, 0), (4, 2.5, 1)]
        for batch in batches:
            restatements.merge_versions(spark, store, frame(batch), revision="version")
        restatements.merge_versions(spark, store, frame(first))
        results.append(_daily(spark, store))
    assert results == [[(2, 15.0, 2), (3, 2.5, 1)]] * 3


def test_retention_starts_at_one(spark, small_dir):
    rows = customers.cohort_retention(spark, small_dir).where("month_number = 0").collect()
    assert rows and all(r.retention == 1 and r.customers == r.cohort_size for r in rows)
