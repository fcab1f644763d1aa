"""The layered warehouse: raw (``src``), staged (``stg``) and published (``prd``) tables.

Each layer table is a folder named ``<layer>_<source name>`` under the
warehouse root, with room for two Parquet copies.  A write fills the copy that
is not in use and then switches the table to it by adding a small numbered
marker under ``_state``.  A write that fails midway therefore leaves the old
table readable, a repeated load never doubles rows, and storage never holds
more than two copies.  Dropping a table adds a marker too; the next write
reuses its space.  Any later run finds the same state in the markers.

A table can also take change feeds (:meth:`Warehouse.apply`).  They are stored
beside the copy in use, and readers see the table with its changes.  After
``MAX_FEEDS`` of them, the next one is written together with the table as a new copy.

Row counts are observed during the write itself (``DataFrame.observe``), so
counting never reads the input a second time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.changes import apply_changes

LAYERS = ("src", "stg", "prd")
COPIES = ("copy_0", "copy_1")
DROPPED = "dropped"
FEED = "changes_"
MAX_FEEDS = 8


@dataclass(frozen=True)
class WriteReport:
    """Outcome of one table write."""

    table: str
    layer: str
    rows: int | None
    status: str
    error: str | None = None


class SelfOverwriteError(RuntimeError):
    """Raised when a write's target table is also one of its inputs."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_folders(df: DataFrame) -> list[str]:
    """The root folders that the file scans of ``df`` read."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    found = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() != "LogicalRelation":
            continue
        relation = leaf.relation()
        if relation.getClass().getSimpleName() == "HadoopFsRelation":
            roots = relation.location().rootPaths()
            found += [str(roots.apply(j).toUri().getPath()) for j in range(roots.size())]
    return found


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path part of ``path`` once its file system has qualified it."""
    hpath, fs = _hadoop_path(spark, path)
    return str(fs.makeQualified(hpath).toUri().getPath())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, root: str) -> list[str]:
    hpath, fs = _hadoop_path(spark, root)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def folder_bytes(spark: SparkSession, path: str) -> int:
    hpath, fs = _hadoop_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; callers pass only folders that they made themselves."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def write_counted(df: DataFrame, writer_call, label: str = "rows") -> int:
    """Run ``writer_call(df_observed)`` and return the rows it wrote.

    The count is an observed metric of the writing job: one pass over the
    input, no second scan.
    """
    obs = Observation(f"{label}_{uuid.uuid4().hex}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer_call(observed)
    return int(obs.get["rows"])


class Warehouse:
    """Layer tables as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def table_name(layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        return f"{layer}_{name}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{self.table_name(layer, name)}"

    def _markers(self, layer: str, name: str) -> list[tuple[int, str]]:
        """Numbered states of a table, oldest first: the copy switched to, or ``dropped``."""
        hpath, fs = _hadoop_path(self.spark, self.path(layer, name) + "/_state")
        if not fs.exists(hpath):
            return []
        names = [s.getPath().getName().split("-", 1) for s in fs.listStatus(hpath)]
        return sorted((int(number), state) for number, state in names)

    def _mark(self, layer: str, name: str, state: str) -> None:
        markers = self._markers(layer, name)
        number = markers[-1][0] + 1 if markers else 0
        hpath, fs = _hadoop_path(self.spark, f"{self.path(layer, name)}/_state/{number}-{state}")
        fs.create(hpath, False).close()

    def exists(self, layer: str, name: str) -> bool:
        markers = self._markers(layer, name)
        return bool(markers) and markers[-1][1] != DROPPED

    def copy_path(self, layer: str, name: str) -> str:
        """The Parquet folder of the copy in use, without changes applied since."""
        return self._folders(layer, name)[0]

    def _folders(self, layer: str, name: str) -> list[str]:
        """The folder of the copy in use, and those of the feeds applied to it, oldest first."""
        if not self.exists(layer, name):
            raise FileNotFoundError(f"{self.table_name(layer, name)} is not stored under {self.root}")
        states = [state for _, state in self._markers(layer, name)]
        start = max(i for i, state in enumerate(states) if state in COPIES)
        return [f"{self.path(layer, name)}/{state}" for state in states[start:]]

    def committed_at(self, layer: str, name: str) -> int | None:
        """When ``<layer>_<name>`` was last written, in epoch milliseconds; ``None`` if it is not stored."""
        if not self.exists(layer, name):
            return None
        number, state = self._markers(layer, name)[-1]
        hpath, fs = _hadoop_path(self.spark, f"{self.path(layer, name)}/_state/{number}-{state}")
        return int(fs.getFileStatus(hpath).getModificationTime())

    def tables(self) -> list[str]:
        """Stored layer tables, by table name."""
        split = [n.split("_", 1) for n in list_folders(self.spark, self.root) if n.split("_", 1)[0] in LAYERS and "_" in n]
        return [self.table_name(layer, name) for layer, name in split if self.exists(layer, name)]

    def read(self, layer: str, name: str) -> DataFrame:
        copy, *feeds = [self.spark.read.parquet(folder) for folder in self._folders(layer, name)]
        return apply_changes(copy, feeds, self._feed_keys(feeds[0]) if feeds else ())

    @staticmethod
    def _feed_keys(feed: DataFrame) -> list[str]:
        """A feed's key columns are marked in its own schema."""
        return [f.name for f in feed.schema if f.metadata.get("key")]

    def check_not_input(self, df: DataFrame, layer: str, name: str) -> None:
        """Refuse a write whose target table is also read by ``df``."""
        target = qualified_path(self.spark, self.path(layer, name)).rstrip("/") + "/"
        if any((folder + "/").startswith(target) for folder in input_folders(df)):
            raise SelfOverwriteError(f"{self.table_name(layer, name)} is an input of the write that would replace it")

    def write(self, df: DataFrame, layer: str, name: str) -> WriteReport:
        """Replace ``<layer>_<name>`` with ``df`` and report the rows written."""
        self.check_not_input(df, layer, name)
        return self.replace(df, layer, name)

    def replace(self, df: DataFrame, layer: str, name: str) -> WriteReport:
        """Like :meth:`write`, but ``df`` may read the table as it is now: the copy in use is only read."""
        last = next((state for _, state in reversed(self._markers(layer, name)) if state in COPIES), COPIES[1])
        copy = COPIES[1 - COPIES.index(last)]
        path = f"{self.path(layer, name)}/{copy}"
        rows = write_counted(df, lambda d: d.write.mode("overwrite").parquet(path), self.table_name(layer, name))
        self._mark(layer, name, copy)
        return WriteReport(self.table_name(layer, name), layer, rows, "ok")

    def apply(self, feed: DataFrame, layer: str, name: str, keys: Sequence[str]) -> WriteReport:
        """Apply a change feed to a stored table and report the feed's rows; applying it again alters nothing.

        The cost follows the feed, not the table, but for one in ``MAX_FEEDS`` that rewrites the table.
        """
        copy, *feeds = self._folders(layer, name)
        stored = [self._feed_keys(self.spark.read.parquet(f)) for f in feeds[:1]]
        if stored and stored != [[c for c in feed.columns if c in keys]]:
            raise ValueError(f"{self.table_name(layer, name)} takes changes by {stored[0]}, not {list(keys)}")
        if len(feeds) >= MAX_FEEDS:
            self.replace(apply_changes(self.read(layer, name), [feed], keys), layer, name)
            return WriteReport(self.table_name(layer, name), layer, feed.count(), "ok")
        marked = feed.select(*[F.col(c).alias(c, metadata={"key": True}) if c in keys else c for c in feed.columns])
        state = f"{FEED}{len(feeds)}"
        rows = write_counted(marked, lambda d: d.write.mode("overwrite").parquet(f"{self.path(layer, name)}/{state}"), "changes")
        self._mark(layer, name, state)
        return WriteReport(self.table_name(layer, name), layer, rows, "ok")

    def drop(self, layer: str, name: str) -> bool:
        """Drop a stored table, also one of an earlier run; returns whether there was one.

        Only the table's state changes.  Folders that no warehouse wrote have
        none, so they count as missing and stay as they are.
        """
        if not self.exists(layer, name):
            return False
        self._mark(layer, name, DROPPED)
        return True
