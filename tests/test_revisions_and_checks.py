"""Revision handling and data checks against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from dimflow.operators import checks
from dimflow.operators.revisions import dedupe_rows, late_lines, latest_revision, restated_lines

T = dt.datetime
SCHEMA = ("SalesOrderNumber string, SalesOrderLineNumber int, RevisionNumber int, SalesAmount decimal(19,4), "
          "OrderDate timestamp_ntz, ModifiedDate timestamp_ntz, ProductKey bigint")
ROWS = [
    ("SO1", 1, 1, Decimal("10.0000"), T(2020, 1, 1), T(2020, 1, 1), 7),
    ("SO1", 1, 1, Decimal("10.0000"), T(2020, 1, 1), T(2020, 1, 1), 7),   # exact copy
    ("SO1", 1, 2, Decimal("12.0000"), T(2020, 1, 1), T(2020, 3, 1), 7),   # restated
    ("SO1", 2, 1, Decimal("5.0000"), T(2020, 1, 1), T(2020, 1, 31, 0, 0, 1), 8),
    ("SO1 ", 1, 1, Decimal("1.0000"), T(2020, 1, 1), T(2020, 1, 2), 9),   # key with a trailing space is another order
    ("SO2", 1, 3, Decimal("-4.0000"), T(2021, 5, 5), T(2021, 5, 5), 7),
    ("SO2", 1, 1, Decimal("4.0000"), T(2021, 5, 5), T(2021, 5, 4), 7),
]


def test_latest_revision_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    best = {}
    for r in ROWS:
        k = (r[0], r[1])
        if k not in best or (r[2], r[5]) > (best[k][2], best[k][5]):
            best[k] = r
    assert sorted(tuple(r) for r in latest_revision(df).collect()) == sorted(best.values())


def test_dedupe_keeps_each_distinct_row_once(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert sorted(tuple(r) for r in dedupe_rows(df).collect()) == sorted(set(ROWS))


def test_restated_lines(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.SalesOrderNumber, r.SalesOrderLineNumber): r for r in restated_lines(df).collect()}
    assert set(got) == {("SO1", 1), ("SO2", 1)}
    assert got[("SO1", 1)].revisions == 2 and got[("SO1", 1)].first_amount == Decimal("10.0000")
    assert got[("SO1", 1)].last_amount == Decimal("12.0000")
    assert got[("SO2", 1)].first_amount == Decimal("4.0000") and got[("SO2", 1)].last_amount == Decimal("-4.0000")


def test_late_lines_floor_days_and_strict_threshold(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted((r.SalesOrderNumber, r.SalesOrderLineNumber, r.RevisionNumber, r.days_late) for r in late_lines(df, 30).collect())
    # 30 days and one second is more than 30 days; exactly 30 days would not be.
    assert got == [("SO1", 1, 2, 60), ("SO1", 2, 1, 30)]


def test_null_profile_counts_nulls_not_nan_or_empty(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (2, "", None)], "a int, b string, c double")
    got = {(r.column_name): (r.row_count, r.null_count) for r in checks.null_profile(df, "t").collect()}
    assert got == {"a": (2, 0), "b": (2, 1), "c": (2, 1)}


def test_fill_report_counts(spark):
    df = spark.createDataFrame([(None, None, float("nan")), (1, None, None), (2, T(2020, 1, 1), 1.0)], "k bigint, e timestamp_ntz, w double")
    got = {r.column_name: (r.filled_count, r.unfilled) for r in checks.fill_report(df, {"k": 0, "e": "N/A", "w": 0}).collect()}
    assert got == {"k": (1, 0), "e": (0, 2), "w": (2, 0)}


def test_quarantine_reasons(spark):
    sales = spark.createDataFrame(
        [("A", 1, 1, 1, 10), ("B", 1, 1, 99, 10), ("C", 1, 1, 1, None), ("D", 1, 1, 1, 77), ("E", 1, 1, 99, None)],
        "SalesOrderNumber string, SalesOrderLineNumber int, RevisionNumber int, ProductKey bigint, SalesTerritoryKey bigint",
    )
    products = spark.createDataFrame([(1,), (1,)], "ProductKey bigint")   # repeated key must not repeat sales rows
    territories = spark.createDataFrame([(10,)], "SalesTerritoryKey bigint")
    got = sorted((r.SalesOrderNumber, r.reason) for r in checks.quarantine_reason(sales, products, territories).collect())
    assert got == [("A", None), ("B", "unknown_product"), ("C", "unknown_territory"), ("D", "unknown_territory"), ("E", "unknown_product")]


def test_version_overlaps_brute_force(spark):
    rows = [
        ("P1", 1, T(2020, 1, 1), T(2021, 1, 1)),
        ("P1", 2, T(2021, 1, 1), None),             # touches 1: no overlap
        ("P1", 3, T(2020, 6, 1), T(2020, 7, 1)),    # inside 1
        ("P2", 4, T(2020, 1, 1), T(2020, 1, 1)),    # empty period
        ("P2", 5, T(2019, 1, 1), None),
        ("P3", 6, T(2020, 1, 1), None),
        ("P3", 7, T(2020, 1, 1), None),             # same start: overlap
    ]
    df = spark.createDataFrame(rows, "ProductAlternateKey string, ProductKey bigint, StartDate timestamp_ntz, EndDate timestamp_ntz")
    far = T(9999, 12, 31)
    want = set()
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[1] < b[1]:
                ae, be = a[3] or far, b[3] or far
                if a[2] < ae and b[2] < be and a[2] < be and b[2] < ae:
                    want.add((a[0], a[1], b[1]))
    got = {tuple(r) for r in checks.version_overlaps(df).collect()}
    assert got == want == {("P1", 1, 3), ("P3", 6, 7)}


def test_current_version_rules(spark):
    rows = [("A", 1, T(2020, 1, 1), None, "Current"), ("A", 2, T(2021, 1, 1), None, "Current"),
            ("B", 3, T(2020, 1, 1), T(2021, 1, 1), None), ("B", 4, T(2021, 1, 1), T(2022, 1, 1), "current"),
            ("C", 5, T(2020, 1, 1), None, "Current")]
    df = spark.createDataFrame(rows, "ProductAlternateKey string, ProductKey bigint, StartDate timestamp_ntz, EndDate timestamp_ntz, Status string")
    assert sorted((r[0], r[1]) for r in checks.current_versions(df).collect()) == [("A", 2), ("C", 5)]
    assert [(r[0], r[1]) for r in checks.multiple_current_versions(df).collect()] == [("A", 2)]
    got = [(r[0], r[1], r[2]) for r in checks.products_without_current_version(df).collect()]
    assert got == [("B", 2, T(2022, 1, 1))]
    counts = defaultdict(int)
    for r in rows:
        counts[r[0]] += 1
    assert counts["B"] == 2


def test_version_overlaps_random_against_brute_force(spark):
    import random

    rnd = random.Random(21)
    rows = []
    for k in range(60):
        start = T(2018, 1, 1) + dt.timedelta(days=rnd.randint(0, 2000), seconds=rnd.randint(0, 5))
        length = rnd.choice([None, 0, 1, 30, 200, 400, 900, 3000])
        end = None if length is None else start + dt.timedelta(days=length)
        rows.append((f"P{k % 7}", k, start, end))
    # One product with many back-to-back versions that only touch.
    t0 = T(2015, 1, 1)
    for k in range(100, 140):
        rows.append(("CHAIN", k, t0 + dt.timedelta(days=90 * (k - 100)), t0 + dt.timedelta(days=90 * (k - 99))))
    df = spark.createDataFrame(rows, "ProductAlternateKey string, ProductKey bigint, StartDate timestamp_ntz, EndDate timestamp_ntz")
    far = T(9999, 12, 31)
    want = set()
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[1] < b[1]:
                ae, be = a[3] or far, b[3] or far
                if a[2] < ae and b[2] < be and a[2] < be and b[2] < ae:
                    want.add((a[0], a[1], b[1]))
    for days in (30, 365):
        got = [tuple(r) for r in checks.version_overlaps(df, bucket_days=days).collect()]
        assert len(got) == len(set(got)) and set(got) == want
