"""Equi-joins with pandas-style column handling.

``join_on`` behaves like a keyed merge: the key columns appear once, the left
side's columns come first, and a non-key name present on both sides gets a
suffix on each side.  Keys compare with ``=``, so NULL never matches.

No broadcast hint is given.  Catalyst broadcasts a side whose estimated size
is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution
re-plans with measured sizes, so a lookup table that grows past the threshold
falls back to a shuffle join instead of exhausting executor memory; skewed
partitions of such a join are split by the adaptive skew-join rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join on equal key columns, suffixing shared non-key names.

    Output columns: the left side's in order (keys included once), then the
    right side's non-key columns in order.  In right and full joins, rows found
    only on the right keep their keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    shared = (set(left.columns) & set(right.columns)) - set(keys)
    left_named = left.withColumnsRenamed({c: c + suffixes[0] for c in shared})
    right_named = right.withColumnsRenamed({c: c + suffixes[1] for c in shared})
    cond = [left_named[k] == right_named[k] for k in keys]
    joined = left_named.join(right_named, cond, how)
    one_sided = how.lower().replace("_", "") in ("right", "rightouter", "outer", "full", "fullouter")
    key_column = lambda c: F.coalesce(left_named[c], right_named[c]).alias(c) if one_sided else left_named[c]
    columns = [key_column(c) if c in keys else left_named[c] for c in left_named.columns]
    columns += [right_named[c] for c in right_named.columns if c not in keys]
    return joined.select(*columns)


def flatten(base: DataFrame, steps: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Chain inner joins: each step joins a lookup on a key already present.

    Used for snowflake hierarchies, where a later key is brought in by an
    earlier join (product -> subcategory -> category).
    """
    out = base
    for lookup, key in steps:
        out = join_on(out, lookup, key)
    return out


SALT = "_salt"


def hot_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """Key values that may hold ``share`` or more of the rows.

    One pass of Spark's frequent-items sketch over the key column: every key
    at or above ``share`` is returned (a few rarer ones may be too, which only
    costs a little salting).  At most about ``1 / share`` values come back,
    so the list on the driver has a fixed bound whatever the table's size.
    NULL is never hot (it matches nothing in an equi-join).  A streaming
    input has none: each micro-batch is joined on its own.
    """
    if df.isStreaming:
        return []
    items = df.select(key).where(F.col(key).isNotNull()).stat.freqItems([key], support=share).first()[0]
    return list(items or [])


BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 * 2**20
ROWS_PER_TASK = 5_000_000


def rows_and_bytes(df: DataFrame) -> tuple[int, int]:
    """Row count and approximate size in memory, from one pass: 16 bytes per value, and the length of texts."""
    wide = [f.name for f in df.schema.fields if f.dataType.typeName() in ("string", "binary", "array", "map", "struct")]
    size = F.lit(16 * len(df.columns))
    for c in wide:
        size = size + F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0))
    rows, total = df.agg(F.count(F.lit(1)), F.sum(size.cast("long"))).first()
    return rows, total or 0


def hot_key_salts(df: DataFrame, key: str, hot: Sequence, rows_per_task: int = ROWS_PER_TASK, min_salts: int = 2) -> dict:
    """How many pieces each hot key is split into: one per ``rows_per_task`` of its rows.

    One aggregation over the rows of the hot keys only (the ``isin`` filter
    reaches the scan); one row per hot key comes back, so the result on the
    driver is as small as the hot-key list.  A key holding a third of a
    100 TB table is split into as many tasks as its size needs, not into a
    fixed number of very large ones.
    """
    counts = df.where(F.col(key).isin(list(hot))).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).collect()
    return {r[0]: max(min_salts, -(-r["_n"] // rows_per_task)) for r in counts}


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    salts: int | None = None,
    hot: list | None = None,
    hot_from: DataFrame | None = None,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join fact rows to a lookup on ``key`` without letting a hot key land on one task.

    The lookup's rows and bytes are counted first (one pass over a dimension).  Up
    to ``broadcast_max_rows`` and ``broadcast_max_bytes`` it is broadcast: every task joins its own fact
    rows locally and skew cannot arise.  Beyond that bound the join
    shuffles, and keys that may hold 1% or more of the fact rows (``hot``,
    found in ``hot_from``, default the fact itself) are split into pieces:
    ``salts`` pieces each when given, else one piece per ``rows_per_task``
    of the key's rows (:func:`hot_key_salts`).  A hot key's fact rows get a
    salt from a hash of the whole row (stable if a task is rerun) and its
    lookup rows are repeated once per piece, while all other rows carry
    salt 0.  Each fact row still meets exactly the lookup rows of its key,
    so inner, left, semi and anti joins keep their meaning.  Keys under the
    1% share are not salted; the join stays a sort-merge join, so adaptive
    execution's skew-join rule still splits any of their partitions that
    turn out oversized (it handles the fact side of all four join types).
    A streaming input is joined per micro-batch.
    """
    if fact.isStreaming:
        # Each micro-batch is joined on its own, so its size bounds any skew.
        return fact.join(lookup, key, how)
    rows, size = rows_and_bytes(lookup)
    if rows <= broadcast_max_rows and size <= broadcast_max_bytes:
        return fact.join(F.broadcast(lookup), key, how)
    source = fact if hot_from is None else hot_from
    if hot is None:
        hot = hot_keys(source, key)
    pieces = {k: salts for k in hot} if salts is not None else (hot_key_salts(source, key, hot, rows_per_task) if hot else {})
    if not pieces:
        return fact.join(lookup, key, how)
    key_type = fact.schema[key].dataType
    per_key = F.create_map(*[c for k, n in pieces.items() for c in (F.lit(k).cast(key_type), F.lit(n))])
    n_pieces = F.when(F.col(key).isNull(), F.lit(1)).otherwise(F.coalesce(F.element_at(per_key, F.col(key)), F.lit(1)))
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in fact.columns])
    salted_fact = fact.withColumn(SALT, F.pmod(row_hash, n_pieces.cast("long")).cast("int"))
    salted_lookup = lookup.withColumn(SALT, F.explode(F.sequence(F.lit(0), n_pieces - F.lit(1)).cast("array<int>")))
    # Sort-merge: both sides stream sorted and spill when needed, so no task
    # holds a hash table of fact rows in memory.
    return salted_fact.hint("merge").join(salted_lookup, [key, SALT], how).drop(SALT)
