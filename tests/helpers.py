"""Row comparison helpers for tests."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal


def norm(v):
    if isinstance(v, Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    return ("v", v)


def multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def same_rows(df, expected_rows) -> bool:
    return multiset(tuple(r) for r in df.collect()) == multiset(expected_rows)
