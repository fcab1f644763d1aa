"""Splitting hot keys never changes a join's result, for generated keys and row budgets."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimflow.operators.joins import lookup_join

KEYS = st.one_of(st.none(), st.integers(min_value=0, max_value=4))
FACT = st.lists(st.tuples(KEYS, st.integers(min_value=0, max_value=3)), min_size=1, max_size=60)
# Lookup keys may repeat, so one fact row can meet several lookup rows.
LOOKUP = st.lists(st.tuples(KEYS, st.sampled_from(["a", "b", ""])), min_size=0, max_size=8)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(FACT, LOOKUP, st.integers(min_value=1, max_value=20), st.sampled_from(["inner", "left", "left_anti", "left_semi"]))
def test_split_join_equals_plain_join(spark, fact_rows, lookup_rows, rows_per_task, how):
    fact = spark.createDataFrame(fact_rows, "k bigint, v int")
    lookup = spark.createDataFrame(lookup_rows, "k bigint, name string")
    # A zero row bound forces the shuffle path with hot keys split by their row counts.
    split = lookup_join(fact, lookup, "k", how, broadcast_max_rows=0, rows_per_task=rows_per_task)
    plain = fact.join(lookup, "k", how)
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
