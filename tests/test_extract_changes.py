"""Change feeds, version history and reconciliation, each against a plain computation on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest

from dimflow.operators import reconcile
from dimflow.operators.changes import apply_changes, find_changes
from dimflow.operators.history import add_extracts, kept, overwritten
from dimflow.operators.reconcile import differences, differing_ranges
from dimflow.plans.sync import sync_by_changes, update_history
from dimflow.session import stage
from dimflow.sources import warehouse as W
from dimflow.sources.warehouse import Warehouse

SCHEMA = "id long, part int, name string, amount decimal(9,2), note string"
KEYS = ["id", "part"]


def rows_by_key(r: random.Random, keys: int = 40) -> dict[tuple, tuple]:
    chosen = r.sample([(i, p) for i in range(keys) for p in (1, 2)], keys)
    return {k: (*k, r.choice(["a", "A", "a ", None, ""]), r.choice([None, 1, 2]), r.choice([None, "", "x"])) for k in chosen}


def table(spark, rows):
    return spark.createDataFrame([(a, b, c, None if d is None else Decimal(d), e) for a, b, c, d, e in rows], SCHEMA)


def contents(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("seed", range(3))
def test_changes_turn_one_extract_into_the_next(spark, seed):
    r = random.Random(seed)
    old, new = rows_by_key(r), rows_by_key(r)
    new |= {k: old[k] for k in list(old)[:15]}
    feed = find_changes(table(spark, old.values()), table(spark, new.values()), KEYS)
    kinds = {(x.id, x.part): x.change for x in feed.collect()}
    expected = {k: "insert" for k in new.keys() - old.keys()} | {k: "delete" for k in old.keys() - new.keys()}
    expected |= {k: "update" for k in old.keys() & new.keys() if old[k] != new[k]}
    assert kinds == expected
    once = apply_changes(table(spark, old.values()), [feed], KEYS)
    assert contents(once) == contents(table(spark, new.values())) == contents(apply_changes(once, [feed], KEYS))


def test_changes_between_empty_and_equal_tables(spark):
    rows = table(spark, rows_by_key(random.Random(1)).values())
    none = rows.limit(0)
    assert find_changes(rows, rows, KEYS).count() == 0 and find_changes(none, none, KEYS).count() == 0
    assert {x.change for x in find_changes(none, rows, KEYS).collect()} == {"insert"}
    assert {x.change for x in find_changes(rows, none, KEYS).collect()} == {"delete"}
    with pytest.raises(ValueError):
        find_changes(rows, rows.drop("note"), KEYS)


def test_stored_table_follows_many_extracts(spark, scratch, monkeypatch):
    monkeypatch.setattr(W, "MAX_FEEDS", 2)
    r = random.Random(5)
    warehouse = Warehouse(spark, scratch)
    warehouse.write(table(spark, rows_by_key(r, 12).values()), "src", "T")
    copies = set()
    for _ in range(4):
        extract = table(spark, rows_by_key(r, 12).values())
        sync_by_changes(warehouse, extract, "T", KEYS)
        assert contents(Warehouse(spark, scratch).read("src", "T")) == contents(extract)
        copies.add(warehouse.copy_path("src", "T"))
    assert len(copies) == 2  # the third feed was merged into a new copy
    assert sync_by_changes(warehouse, extract, "T", KEYS).rows == 0
    with pytest.raises(ValueError):
        warehouse.apply(warehouse.read("stg", "TChanges"), "src", "T", ["id"])
    warehouse.write(extract.limit(3), "src", "T")
    assert warehouse.read("src", "T").count() == 3


DAYS = [dt.datetime(2024, m, 1) for m in range(1, 7)]


def brute_history(extracts: dict[dt.datetime, dict[str, tuple]]) -> set[tuple]:
    days, found = sorted(extracts), set()
    for key in {k for e in extracts.values() for k in e}:
        for value, run in itertools.groupby(range(len(days)), lambda i: extracts[days[i]].get(key)):
            run = list(run)
            if value is not None:
                found.add((key, *value, days[run[0]], days[run[-1] + 1] if run[-1] + 1 < len(days) else None))
    return found


@pytest.mark.parametrize("seed", range(4))
def test_any_order_of_extracts_gives_the_same_history(spark, seed):
    r = random.Random(seed)
    extracts = {d: {k: (r.choice([1, 2, None]), r.choice(["a", None])) for k in "pqrs" if r.random() < 0.8} for d in DAYS}
    extracts[DAYS[2]] = {}
    history, known, left = None, [], [*DAYS, r.choice(DAYS)]
    r.shuffle(left)
    while left:
        days, left = left[: r.randint(1, 3)], left[3:] if len(left) > 3 else []
        days = days if left else [d for d in DAYS if d not in known]
        rows = [(k, *v, d) for d in days for k, v in extracts[d].items()]
        arrived = spark.createDataFrame(rows, "key string, price int, colour string, extract_day timestamp_ntz")
        history = add_extracts(history, arrived, ["key"], days, known)
        known += days
        assert {tuple(x) for x in history.select("key", "price", "colour", "StartDate", "EndDate").collect()} == brute_history({d: extracts[d] for d in known})


def test_times_around_new_days():
    a, b, c = DAYS[:3]
    assert overwritten([b], [a, c]) == [(b, c)] and overwritten([c, a], [b]) == [(a, b), (c, None)]
    assert kept([(b, c)]) == [(None, b), (c, None)] and kept([(a, b), (b, c)]) == [(None, a), (c, None)] and kept([(b, None)]) == [(None, b)]


def test_stored_history_survives_a_stop_and_a_late_extract(spark, scratch, monkeypatch):
    warehouse = Warehouse(spark, scratch)
    extract = lambda day, price: spark.createDataFrame([("p", price, day)], "key string, price int, extract_day timestamp_ntz")
    update_history(warehouse, extract(DAYS[0], 1), [DAYS[0]], "P", ["key"])
    with monkeypatch.context() as m:  # stopped after the day was recorded
        m.setattr(warehouse, "replace", lambda df, layer, name: 1 / 0 if name == "PVersions" else Warehouse.replace(warehouse, df, layer, name))
        with pytest.raises(ZeroDivisionError):
            update_history(warehouse, extract(DAYS[2], 2), [DAYS[2]], "P", ["key"])
    update_history(warehouse, extract(DAYS[1], 3), [DAYS[1]], "P", ["key"])
    update_history(warehouse, extract(DAYS[2], 2), [DAYS[2]], "P", ["key"])
    got = sorted(tuple(x) for x in warehouse.read("stg", "PVersions").collect())
    assert got == [("p", 1, DAYS[0], DAYS[1], None), ("p", 2, DAYS[2], None, "Current"), ("p", 3, DAYS[1], DAYS[2], None)]


@pytest.mark.parametrize("seed", range(3))
def test_differences_match_a_plain_comparison(spark, seed):
    r = random.Random(seed)
    source = [row for row in rows_by_key(r, 60).values() for _ in range(r.choice([1, 1, 2]))]
    landed = [row for row in source if r.random() < 0.95]
    landed = [(*row[:3], r.choice([None, 1, 2]), r.choice([None, "", "x"])) if r.random() < 0.1 else row for row in landed] + landed[:3]
    expected = {}
    for key in {row[:2] for row in source + landed}:
        a, b = (Counter(row for row in side if row[:2] == key) for side in (source, landed))
        if a != b:
            changed = [c for i, c in enumerate(("name", "amount", "note"), 2) if {row[i] for row in a} != {row[i] for row in b}] if a and b else []
            expected[key] = (a.total(), b.total(), ",".join(changed))
    got = {(x.id, x.part): (x.source_rows, x.landed_rows, x.changed_columns) for x in differences(table(spark, source), table(spark, landed), KEYS, ranges=16).collect()}
    assert got == expected


def test_one_changed_value_is_found_from_sums_alone(spark):
    rows = [(i, 1, "a", 1, "x") for i in range(500)]
    changed = [(*row[:4], None) if row[0] == 321 else row for row in rows]
    source, landed = table(spark, rows), table(spark, changed)
    ranges = differing_ranges(source, landed, KEYS)
    assert ranges.count() == 1
    plan = ranges._jdf.queryExecution().executedPlan().toString()
    exchanged = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchanged and all("hashpartitioning(_groupingexpression" in line for line in exchanged)  # only sums are sent
    assert plan.count("partial_sum") >= 2
    assert [tuple(x) for x in differences(source, landed, KEYS).collect()] == [(321, 1, 1, 1, "note")]
    assert differences(source, source, KEYS).count() == 0 and differences(source.limit(0), source.limit(0), KEYS).count() == 0


def test_only_rows_of_differing_keys_are_compared(spark, monkeypatch):
    rows = [(i, 1, "a", 1, "x") for i in range(500)]
    source, landed = table(spark, rows), table(spark, [(*row[:4], None) if row[0] % 100 == 7 else row for row in rows])
    stored = {}

    def watched(df, label):
        stored[label] = stage(df, label)
        return stored[label]

    monkeypatch.setattr(reconcile, "stage", watched)
    # All rows lie in one range, which differs.
    assert {x.id for x in differences(source, landed, KEYS, ranges=1).collect()} == {7, 107, 207, 307, 407}
    assert stored["differing-keys"][0].count() == 5
