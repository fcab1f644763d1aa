"""Event sessions however late events come, and files clustered by two columns, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from dimflow.operators.layout import clustered, file_ranges
from dimflow.plans.marts import sales_cube

T0 = dt.datetime(2024, 1, 1, 20)
SCHEMA = "id long, ts timestamp_ntz, user_id long, kind string"
PAUSE = 3600


def made_events(seed: int, n: int = 150) -> list[tuple]:
    """Pauses of exactly an hour, a second more, repeats, and events without time or user."""
    r = random.Random(seed)
    rows = []
    for user in range(4):
        at = T0
        for i in range(n // 4):
            at += dt.timedelta(seconds=r.choice([0, 60, PAUSE, PAUSE + 1, 9000]))
            rows.append((user * 1000 + i, at, user, r.choice(["a", None])))
    rows += r.sample(rows, 20) + [(1, None, 1, "a"), (2, T0, None, "a"), (2, T0, None, "a")]
    r.shuffle(rows)
    return rows


def brute_sessions(rows: list[tuple]) -> set[tuple]:
    times = defaultdict(list)
    for _, ts, user, _ in set(rows):
        if ts is not None and user is not None:
            times[user].append(ts)
    found = set()
    for user, ts in times.items():
        ts.sort()
        start = 0
        for i in range(1, len(ts) + 1):
            if i == len(ts) or ts[i] - ts[i - 1] > dt.timedelta(seconds=PAUSE):
                found.add((user, ts[start], ts[i - 1], i - start))
                start = i
    return found


def test_files_are_equal_and_lookups_read_few(spark, scratch):
    r = random.Random(3)
    rows = [("it's" if r.random() < 0.35 else f"c{r.randrange(300)}" if r.random() < 0.99 else None, dt.date(2024, 1, 1) + dt.timedelta(r.randrange(200)), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "customer string, day date, n int")
    clustered(df, "customer", "day", 25).write.parquet(scratch + "/t")
    stored = spark.read.parquet(scratch + "/t")
    assert sorted(x.n for x in stored.collect()) == list(range(4000))
    files = file_ranges(stored, "customer", "day").collect()
    assert len(files) == 25 and max(f.row_count for f in files) <= 2 * 4000 / 25
    for value, low, high in (("c7", "min_first", "max_first"), (dt.date(2024, 3, 3), "min_second", "max_second")):
        assert sum(f[low] is not None and f[low] <= value <= f[high] for f in files) <= 0.4 * len(files)
    assert clustered(df.limit(0), "customer", "day", 4).collect() == []


def test_cube_tells_totals_from_missing_values(spark):
    rows = [(None, "DE", T0, "o1", 1, 5), (None, "DE", T0, "o1", 1, 5), ("Bikes", None, T0, "o2", 1, 7)]
    mart = spark.createDataFrame(rows, "ProductCategoryName string, SalesTerritoryCountry string, OrderDate timestamp_ntz, SalesOrderNumber string, CustomerKey long, SalesAmount int")
    totals = {tuple(r)[:4]: tuple(r)[4:7] for r in sales_cube(mart).collect()}
    assert totals[(None, None, None, 7)] == (3, 2, 1)  # the grand total
    assert totals[(None, None, None, 3)] == (2, 1, 1)  # all sales without a category


def test_cube_counts_in_tasks_of_bounded_size(spark):
    r = random.Random(5)
    rows = [(r.choice(["Bikes", "Caps", None]), r.choice(["DE", "FR"]), T0.replace(year=r.choice([2023, 2024])), f"o{r.randrange(60)}", r.choice([None, *range(20)]), 1) for _ in range(400)]
    mart = spark.createDataFrame(rows, "ProductCategoryName string, SalesTerritoryCountry string, OrderDate timestamp_ntz, SalesOrderNumber string, CustomerKey long, SalesAmount int")
    cube = sales_cube(mart, rows_per_task=20)
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert all(re.search(rf"hashpartitioning\({key}#\w+, 20\)", plan) for key in ("SalesOrderNumber", "CustomerKey"))
    expected = {}
    for level in range(8):
        for row in rows:
            part = tuple(None if level & (4 >> i) else v for i, v in enumerate((row[0], row[1], row[2].year)))
            expected.setdefault((*part, level), []).append(row)
    assert {tuple(x)[:4]: tuple(x)[4:] for x in cube.collect()} == {
        k: (len(v), len({x[3] for x in v}), len({x[4] for x in v} - {None}), len(v)) for k, v in expected.items()}
