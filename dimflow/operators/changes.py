"""Change feeds: what turns one extract of a table into the next one.

A feed holds the rows that changed and a first column, ``change``:

* ``insert`` and ``update`` rows carry the new values,
* ``delete`` rows carry the old ones.

Only keys and digests of whole rows are compared, so of unchanged rows, which are
most, no other column is sent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.operators.digests import digest_pair
from dimflow.operators.revisions import latest_per_key
from dimflow.session import stage

CHANGE = "change"


def find_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The feed that turns ``old`` into ``new``.

    Both have the same columns and one row per key, and no key is NULL.  All
    columns count, and NULL equals NULL.  The order of rows does not matter.
    """
    if set(old.columns) != set(new.columns):
        raise ValueError(f"columns differ: {sorted(set(old.columns) ^ set(new.columns))}")
    columns, keys = new.columns, list(keys)
    before = old.select(*keys, digest_pair(columns).alias("_old"))
    after = new.select(*keys, digest_pair(columns).alias("_new"))
    kind = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").when(F.col("_old") != F.col("_new"), "update")
    changed, _ = stage(before.join(after, keys, "full").select(*keys, kind.alias(CHANGE)).where(f"{CHANGE} IS NOT NULL"), "changed-keys")
    arrived = new.join(changed.where(f"{CHANGE} <> 'delete'"), keys)
    gone = old.join(changed.where(f"{CHANGE} = 'delete'"), keys)
    return arrived.select(CHANGE, *columns).unionByName(gone.select(CHANGE, *columns))


def apply_changes(table: DataFrame, feeds: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """``table`` after ``feeds``, the oldest first.  Feeds that are applied again, in the same order, alter nothing."""
    if not feeds:
        return table
    columns, keys = table.columns, list(keys)
    rows = feeds[0].select(CHANGE, *columns)
    if len(feeds) > 1:
        numbered = [feed.select(CHANGE, *columns, F.lit(i).alias("_feed")) for i, feed in enumerate(feeds)]
        rows = numbered[0]
        for feed in numbered[1:]:
            rows = rows.unionByName(feed)
        rows = latest_per_key(rows, keys, [F.desc("_feed")]).drop("_feed")
    untouched = table.join(rows.select(*keys), keys, "left_anti").select(*columns)
    return untouched.unionByName(rows.where(f"{CHANGE} <> 'delete'").select(*columns))
