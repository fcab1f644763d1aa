"""NULL filling on generated rows: keeps rows and types, is idempotent, leaves uncastable defaults alone."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimflow.functions.clean import fill_nulls

SCHEMA = "k int, i int, x double, s string, t timestamp_ntz, y double"
# Defaults as the product cleaning uses them; 'N/A' cannot be cast to a timestamp or a double.
DEFAULTS = {"i": 0, "x": 0, "s": "N/A", "t": "N/A", "y": "N/A"}
DOUBLES = st.one_of(st.none(), st.just(float("nan")), st.floats(allow_nan=False, allow_infinity=False))
ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1)),
        DOUBLES,
        st.one_of(st.none(), st.sampled_from(["", " ", "N/A", "x"])),
        st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 1, 1))),
        DOUBLES,
    ),
    min_size=0,
    max_size=15,
)


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_fill_keeps_rows_types_and_is_idempotent(spark, rows):
    keyed = [(n, *r) for n, r in enumerate(rows)]
    df = spark.createDataFrame(keyed, SCHEMA)
    once = fill_nulls(df, DEFAULTS)
    twice = fill_nulls(once, DEFAULTS)
    assert once.dtypes == df.dtypes
    got = sorted(map(_key, once.collect()))
    assert len(got) == len(keyed) and got == sorted(map(_key, twice.collect()))
    before = {r[0]: r for r in keyed}
    for k, i, x, s, t, y in got:
        assert i is not None and x is not None and x != "nan" and s is not None
        original = before[k]
        # Uncastable defaults leave their columns exactly as they were.
        assert t == original[4] and _key((y,)) == _key((original[5],))
        # Values that were present pass unchanged, empty text included.
        if original[3] is not None:
            assert s == original[3]
