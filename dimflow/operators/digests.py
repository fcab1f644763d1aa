"""Digests that stand for rows where only equality matters.

Comparing two large tables row by row would send both over the network whole.
Digests have a fixed size, tell NULL from every value, and can be added up in any
order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: Sequence[str], seed: int = 1) -> Column:
    """64 bits for the values of ``columns`` in their order; digests of two seeds are independent."""
    return F.xxhash64(F.lit(seed), *[part for c in columns for part in (F.isnull(c), F.col(c))])


def digest_pair(columns: Sequence[str]) -> Column:
    """128 bits for the values of ``columns``, enough for different rows of any table to differ."""
    return F.struct(row_digest(columns, 1).alias("a"), row_digest(columns, 2).alias("b"))


def digest_sums(columns: Sequence[str]) -> list[Column]:
    """Aggregates over a set of rows that do not depend on their order: two sets differ if any of these does.

    The halves of each digest are summed apart, so that sums stay exact for up to two billion rows.
    """
    halves = []
    for seed in (1, 2):
        digest = row_digest(columns, seed)
        halves += [F.sum(digest.bitwiseAND(F.lit(2**32 - 1))), F.sum(F.shiftrightunsigned(digest, 32))]
    return [F.count(F.lit(1)).alias("rows"), *[h.alias(f"sum_{i}") for i, h in enumerate(halves)]]
