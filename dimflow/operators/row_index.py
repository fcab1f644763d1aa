"""A gap-free row index in the order of a unique key, computed in parallel.

A global window (``row_number() OVER (ORDER BY key)``) would move the whole
table into one task.  Instead the table is range-partitioned on the key and
sorted within partitions; each row's position inside its partition comes from
``monotonically_increasing_id`` (partition number in the high bits, position
in the low bits), and a tiny table of partition sizes gives each partition
its starting offset.  The numbered rows are staged once on shared storage,
so the sizes and the rows come from the same partitioning even if tasks
rerun or executors are lost.  The staged copy lasts as long as the ``with``
block that reads it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.session import stage, unstage

_LOW_BITS = 33
ROWS_PER_PARTITION = 5_000_000


def range_partitions(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """One range partition per ``rows_per_partition`` rows (one counting pass).

    An explicit range repartition is neither coalesced nor split by adaptive
    execution, so its count must follow the table's size; never fewer than
    the session's shuffle partitions, so a small table still uses all cores.
    """
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(floor, -(-df.count() // rows_per_partition))


@contextmanager
def row_indexed(df: DataFrame, key: str, name: str = "row_index", partitions: int | None = None) -> Iterator[DataFrame]:
    """``df`` with a leading ``name`` column counting 0..n-1 by ascending ``key``.

    ``key`` must be unique; ties would get an arbitrary order.  Without
    ``partitions`` the range partition count follows the row count
    (:func:`range_partitions`).
    """
    n = partitions or range_partitions(df)
    ranged = (
        df.repartitionByRange(n, F.col(key).asc())
        .sortWithinPartitions(F.col(key).asc())
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_id"), _LOW_BITS))
        .withColumn("_pos", F.col("_id").bitwiseAND(F.lit((1 << _LOW_BITS) - 1)))
    )
    ranged, staged_at = stage(ranged, "row-index")
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the running total is cheap even in one task.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna({"_offset": 0})
    indexed = ranged.join(F.broadcast(offsets), "_part")
    try:
        yield indexed.select((F.col("_offset") + F.col("_pos")).cast("bigint").alias(name), *df.columns)
    finally:
        unstage(df.sparkSession, staged_at)
