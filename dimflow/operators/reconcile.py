"""Find the rows in which two copies of a large table differ.

Each row is first reduced to a hash of its key and a digest of its values.  The digests
are summed up per range of key hashes where they lie, so only a few thousand sums are
sent.  Those of the ranges whose sums differ are then summed up per key.  Whole rows
are only compared for the keys that differ, however many ranges these are spread over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.operators.digests import digest_sums, row_digest
from dimflow.session import stage, unstage

RANGES = 2**16
BROADCAST_KEYS = 4_000_000


def differing_ranges(source: DataFrame, landed: DataFrame, keys: Sequence[str], ranges: int = RANGES) -> DataFrame:
    """``hash_range``: ranges of key hashes, at most ``ranges``, in which the tables differ."""
    place = F.pmod(F.xxhash64(*keys), F.lit(ranges)).alias("hash_range")
    sums = [table.groupBy(place).agg(*digest_sums(source.columns)) for table in (source, landed)]
    parts = [c for c in sums[0].columns if c != "hash_range"]
    both = sums[0].alias("s").join(sums[1].alias("l"), "hash_range", "full")
    same = F.lit(True)
    for c in parts:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"l.{c}"))
    return both.where(~same).select("hash_range")


def _differing_keys(source: DataFrame, landed: DataFrame, keys: Sequence[str], ranges: int) -> DataFrame:
    """``_key``: hashes of the keys whose rows differ, stored."""
    digests = [
        stage(table.select(F.xxhash64(*keys).alias("_key"), row_digest(source.columns).alias("_row")), "row-digests")
        for table in (source, landed)
    ]
    found, found_at = stage(differing_ranges(digests[0][0], digests[1][0], ["_key"], ranges), "differing-ranges")
    suspects = F.broadcast(found)  # at most ``ranges`` numbers
    low, high = F.col("_row").bitwiseAND(F.lit(2**32 - 1)), F.shiftrightunsigned("_row", 32)
    sides = [
        table.join(suspects, F.pmod(F.xxhash64("_key"), F.lit(ranges)) == F.col("hash_range")).select(
            "_key", (low * sign).alias("_low"), (high * sign).alias("_high"))
        for (table, _), sign in zip(digests, (1, -1))
    ]
    # Equal sets of rows cancel out.
    sums = sides[0].unionByName(sides[1]).groupBy("_key").agg(F.sum("_low").alias("_low"), F.sum("_high").alias("_high"))
    differing, _ = stage(sums.where("_low <> 0 OR _high <> 0").select("_key"), "differing-keys")
    for path in (digests[0][1], digests[1][1], found_at):
        unstage(source.sparkSession, path)
    return differing


def differences(source: DataFrame, landed: DataFrame, keys: Sequence[str], ranges: int = RANGES) -> DataFrame:
    """One row per key whose rows differ, in number or in any value.

    ``source_rows`` and ``landed_rows`` count them.  ``changed_columns`` names, in the
    table's order and joined by commas, the columns whose values differ; it is
    empty if only the number does, or if one side has no rows.  Repeats of a row
    do not change its values.  NULL equals only NULL.  The order of rows does not matter.
    """
    if source.columns != landed.columns:
        raise ValueError("both tables must have the same columns in the same order")
    keys = list(keys)
    differing = _differing_keys(source, landed, keys, ranges)
    if differing.count() <= BROADCAST_KEYS:
        differing = F.broadcast(differing)
    sides = [
        table.join(differing, F.xxhash64(*keys) == F.col("_key")).select(*source.columns, F.lit(side).alias("_side"))
        for side, table in enumerate((source, landed))
    ]
    others = [c for c in source.columns if c not in keys]
    on = lambda side, value: F.when(F.col("_side") == side, value)
    values = lambda c, side: F.sort_array(F.collect_set(on(side, row_digest([c])))).alias(f"_{side}_{c}")
    rows = sides[0].unionByName(sides[1]).withColumn("_row", row_digest(source.columns)).groupBy(*keys).agg(
        *[F.count(on(side, 1)).alias(name) for side, name in enumerate(("source_rows", "landed_rows"))],
        # How often each row occurs counts too: exact sums of both halves of the digests.
        *[F.sum(on(side, half)).alias(f"_{name}_{side}") for side in (0, 1) for name, half in (
            ("low", F.col("_row").bitwiseAND(F.lit(2**32 - 1))), ("high", F.shiftrightunsigned("_row", 32)))],
        *[values(c, side) for c in others for side in (0, 1)],
    )
    changed = F.array_compact(F.array(*[F.when(F.col(f"_0_{c}") != F.col(f"_1_{c}"), F.lit(c)) for c in others]))
    both = (F.col("source_rows") > 0) & (F.col("landed_rows") > 0)
    alike = (F.col("source_rows") == F.col("landed_rows")) & (F.col("_low_0") == F.col("_low_1")) & (F.col("_high_0") == F.col("_high_1"))
    return rows.where(~F.coalesce(alike, F.lit(False))).select(
        *keys, "source_rows", "landed_rows", F.when(both, F.array_join(changed, ",")).otherwise("").alias("changed_columns")
    )
