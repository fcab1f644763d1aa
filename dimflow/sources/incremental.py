"""Incremental extraction with a stored watermark.

Each run copies the source rows changed after the stored watermark and up to
the run's upper bound into the landed table, then stores the bound.  Runs are
numbered: run ``k`` writes into its own partition ``load_run=k`` of the
landed table, replacing whatever an earlier attempt of run ``k`` left, and
only then records watermark ``k``.  A run stopped before its watermark is
stored is therefore redone in full by the next attempt - no gaps and no
doubles - and no file is ever appended twice.

Watermarks are one-row JSON folders ``run=k`` that are only added, never
rewritten; the current watermark is the one of the highest committed run.
"""

from __future__ import annotations

from datetime import datetime

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.sources.warehouse import list_folders, path_exists, write_counted

RUN_COLUMN = "load_run"


@dataclass(frozen=True)
class Watermark:
    run: int
    bound: str | None


class WatermarkStore:
    """Committed watermarks of one incremental load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def last(self) -> Watermark:
        runs = [
            int(name.split("=", 1)[1])
            for name in list_folders(self.spark, self.path)
            if name.startswith("run=") and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS")
        ]
        if not runs:
            return Watermark(0, None)
        run = max(runs)
        row = self.spark.read.json(f"{self.path}/run={run}").first()
        return Watermark(run, row["bound"])

    def commit(self, run: int, bound: str) -> None:
        self.spark.createDataFrame([(bound,)], "bound string").coalesce(1).write.mode("overwrite").json(
            f"{self.path}/run={run}"
        )


def extract_increment(
    source: DataFrame,
    target_path: str,
    watermarks: WatermarkStore,
    upper_bound: str,
    column: str = "ModifiedDate",
    stop_before_commit: bool = False,
) -> int:
    """Land the rows with ``watermark < column <= upper_bound``; returns rows landed.

    A bound before the stored watermark is refused: moving the watermark back
    would land the rows between them again.

    ``stop_before_commit`` ends the run after the landing write, without
    storing the watermark - the state a run leaves when it is killed there.
    """
    last = watermarks.last()
    if last.bound is not None and datetime.fromisoformat(upper_bound) < datetime.fromisoformat(last.bound):
        raise ValueError(f"upper bound {upper_bound} lies before the stored watermark {last.bound}")
    run = last.run + 1
    bound = F.lit(upper_bound).cast("timestamp_ntz")
    rows = source.where(F.col(column) <= bound)
    if last.bound is not None:
        rows = rows.where(F.col(column) > F.lit(last.bound).cast("timestamp_ntz"))
    path = f"{target_path.rstrip('/')}/{RUN_COLUMN}={run}"
    landed = write_counted(rows, lambda d: d.write.mode("overwrite").parquet(path), "increment")
    if not stop_before_commit:
        watermarks.commit(run, upper_bound)
    return landed


def read_landed(spark: SparkSession, target_path: str, watermarks: WatermarkStore) -> DataFrame:
    """The landed table of all committed runs, without the run column.

    The partition of a run whose watermark was never stored is left out (the
    filter prunes it before any file is read): its rows are landed again by
    the run that redoes it.
    """
    committed = watermarks.last().run
    return spark.read.parquet(target_path).where(F.col(RUN_COLUMN) <= committed).drop(RUN_COLUMN)
