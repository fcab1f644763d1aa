"""Lay out a table's files so that a filter on either of two columns reads few of them.

The rows are cut into slices of equal size by the first column, and each slice into
files of equal size by the second.  With ``n`` files, a value of either column then
lies in about the square root of ``n`` of them, and the statistics in Parquet files let
readers skip the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 100_000


def _literal(value: object, kind: str) -> str:
    """A value in SQL."""
    text = "NULL" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"CAST({text} AS {kind})"


def _place(row: str, starts: list[str]) -> str:
    """SQL for how many of ``starts``, which are in order, are not after ``row``."""
    cases = " ".join(f"WHEN {row} < {start} THEN {i}" for i, start in enumerate(starts))
    return f"CASE {cases} ELSE {len(starts)} END" if starts else "0"


def clustered(df: DataFrame, first: str, second: str, files: int) -> DataFrame:
    """``df`` in ``files`` partitions, each a range of ``first`` and of ``second``, for one write.

    The ranges come from a sample of about ``SAMPLE`` rows, the only rows that reach the
    driver.  Rows of one value are told apart by the rest of the row, so that
    even a value with a third of all rows is spread over files of equal size.
    """
    kinds = {c: df.schema[c].dataType.simpleString() for c in (first, second)}
    total = df.count()
    keyed = df.withColumn("_rest", F.xxhash64(*df.columns))
    sample = keyed.select(first, second, "_rest").where(F.rand(5) < SAMPLE / max(1, total)).collect()

    def in_order(rows: list, a: str, b: str) -> list:
        return sorted(rows, key=lambda r: tuple((r[c] is not None, r[c]) for c in (a, b, "_rest")))

    def starts(rows: list, a: str, b: str, places: list[int]) -> list[str]:
        """The rows at these places, as SQL values that compare by ``a``, then ``b``."""
        return [f"struct({_literal(r[a], kinds[a])}, {_literal(r[b], kinds[b])}, {r['_rest']}L)" for r in (rows[i] for i in places)] if rows else []

    slices = max(1, round(math.sqrt(files)))
    cuts = [files * i // slices for i in range(slices + 1)]  # the first file of each slice
    rows = in_order(sample, first, second)
    bounds = [len(rows) * c // files for c in cuts]
    placed = keyed.withColumns({"_by_first": F.struct(first, second, "_rest"), "_by_second": F.struct(second, first, "_rest")})
    placed = placed.withColumn("_slice", F.expr(_place("_by_first", starts(rows, first, second, bounds[1:-1]))))
    cases = []
    for i in range(slices):
        part, n = in_order(rows[bounds[i] : bounds[i + 1]], second, first), cuts[i + 1] - cuts[i]
        cases.append(f"WHEN {i} THEN {cuts[i]} + {_place('_by_second', starts(part, second, first, [len(part) * k // n for k in range(1, n)]))}")
    return placed.repartitionById(files, F.expr(f"CASE _slice {' '.join(cases)} END")).select(*df.columns)


def file_ranges(df: DataFrame, first: str, second: str) -> DataFrame:
    """Per file of a stored table: ``file``, ``row_count``, and the lowest and highest value of both columns."""
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("row_count"), F.min(first).alias("min_first"), F.max(first).alias("max_first"),
        F.min(second).alias("min_second"), F.max(second).alias("max_second"),
    )
