"""Keyed joins: key once, suffixes on shared names, NULL keys never match."""

from __future__ import annotations

from dimflow.operators.joins import flatten, join_on


def test_join_on_suffixes_and_order(spark):
    left = spark.createDataFrame([(1, 10, "a"), (2, None, "b"), (3, 30, "c")], "id int, key int, name string")
    right = spark.createDataFrame([(10, "x"), (10, "x2"), (None, "n"), (40, "z")], "key int, name string")
    out = join_on(left, right, "key")
    assert out.columns == ["id", "key", "name_x", "name_y"]
    rows = sorted(tuple(r) for r in out.collect())
    # The repeated lookup key repeats the left row; NULL keys match nothing.
    assert rows == [(1, 10, "a", "x"), (1, 10, "a", "x2")]


def test_flatten_chains_keys_brought_in(spark):
    p = spark.createDataFrame([(1, 5), (2, 6), (3, None)], "p int, s int")
    s = spark.createDataFrame([(5, 100), (6, 999)], "s int, c int")
    c = spark.createDataFrame([(100, "cat")], "c int, cname string")
    out = flatten(p, [(s, "s"), (c, "c")])
    assert out.columns == ["p", "s", "c", "cname"]
    assert [tuple(r) for r in out.collect()] == [(1, 5, 100, "cat")]


def test_lookup_join_splits_hot_keys_without_changing_results(spark):
    from dimflow.operators.joins import hot_keys, lookup_join

    # One key holds most of the rows; key 5 has no lookup row; NULL matches nothing.
    fact_rows = [(1, i) for i in range(300)] + [(2, i) for i in range(20)] + [(5, 0), (None, 1)] + [(1, 0)] * 3
    fact = spark.createDataFrame(fact_rows, "k int, v int")
    lookup = spark.createDataFrame([(1, "one"), (2, "two"), (None, "null")], "k int, name string")
    assert 1 in hot_keys(fact, "k", share=0.2) and None not in hot_keys(fact, "k", share=0.2)
    for how in ("inner", "left", "left_anti", "left_semi"):
        # A zero row bound forces the salted shuffle path even for this small lookup.
        salted = lookup_join(fact, lookup, "k", how, salts=4, hot=[1], broadcast_max_rows=0)
        broadcast = lookup_join(fact, lookup, "k", how)
        plain = fact.join(lookup, "k", how)
        assert sorted(map(tuple, broadcast.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr), how
        assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr), how
    salted = lookup_join(fact, lookup, "k", "inner", salts=4, hot=[1], broadcast_max_rows=0)
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan and "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    small = lookup_join(fact, lookup, "k", "inner")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in small and "BuildRight" in small


def test_hot_key_pieces_follow_the_key_size(spark):
    from dimflow.operators.joins import hot_key_salts, lookup_join

    # Key 1 holds 600 rows, key 2 forty, key 3 one; NULL keys match nothing.
    fact_rows = [(1, i) for i in range(600)] + [(2, i) for i in range(40)] + [(3, 0), (None, 5)]
    fact = spark.createDataFrame(fact_rows, "k bigint, v int")
    lookup = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three"), (None, "null")], "k bigint, name string")
    assert hot_key_salts(fact, "k", [1, 2], rows_per_task=100) == {1: 6, 2: 2}
    for how in ("inner", "left", "left_anti", "left_semi"):
        # A zero row bound forces the shuffle path; hot keys are found by the frequent-items pass.
        sized = lookup_join(fact, lookup, "k", how, broadcast_max_rows=0, rows_per_task=100)
        plain = fact.join(lookup, "k", how)
        assert sorted(map(tuple, sized.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr), how
    sized = lookup_join(fact, lookup, "k", "inner", broadcast_max_rows=0, rows_per_task=100)
    plan = sized._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan and "SortMergeJoin" in plan


def test_hot_string_keys_are_split(spark):
    from dimflow.operators.joins import lookup_join

    # Text keys, one of them hot; the empty string is a value, NULL matches nothing.
    fact_rows = [("a", i) for i in range(200)] + [("", 1), ("b", 2), (None, 3)]
    fact = spark.createDataFrame(fact_rows, "k string, v int")
    lookup = spark.createDataFrame([("a", 1), ("", 2), (None, 3)], "k string, w int")
    for how in ("inner", "left", "left_anti"):
        split = lookup_join(fact, lookup, "k", how, broadcast_max_rows=0, rows_per_task=30)
        plain = fact.join(lookup, "k", how)
        assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr), how
