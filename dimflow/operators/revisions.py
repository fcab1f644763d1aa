"""Revision handling for fact rows that arrive more than once.

A sales order line may come as exact copies and as restated revisions.  These
operators pick one row per line or per line revision.  All of them shuffle on
the line key only, after a map-side step that drops copies: a partial group
limit (at most one row per key leaves each task) or a partial aggregation.
So even a line whose copies made up a third of the table would reach the
shuffle as one row per map task, not as a third of the rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE_KEY = ("SalesOrderNumber", "SalesOrderLineNumber")
REVISION_KEY = ("SalesOrderNumber", "SalesOrderLineNumber", "RevisionNumber")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = LINE_KEY,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per key: the first by ``order`` (default highest revision, then latest change).

    ``row_number() == 1`` is planned with a partial window group limit before
    the exchange, so each task ships at most one row per key.
    """
    if order is None:
        order = [F.col("RevisionNumber").desc(), F.col("ModifiedDate").desc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_revision(sales: DataFrame) -> DataFrame:
    """The latest revision of each order line; ties on revision go to the latest change."""
    return latest_per_key(sales, LINE_KEY)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, all columns compared, NULL equal to NULL.

    A hash aggregate with a map-side partial step removes copies before the
    shuffle.
    """
    return df.distinct()


def restated_lines(sales: DataFrame) -> DataFrame:
    """Order lines that came in two or more distinct revisions.

    ``first_amount`` is the amount of the lowest revision and ``last_amount``
    that of the highest, each taken from the row changed last within its
    revision.  A light pass finds the lines whose revisions differ; only
    their rows are aggregated in full.
    """
    first_order = F.struct(-F.col("RevisionNumber"), F.col("ModifiedDate"))
    last_order = F.struct(F.col("RevisionNumber"), F.col("ModifiedDate"))
    restated = (
        sales.groupBy(*LINE_KEY)
        .agg(F.min("RevisionNumber").alias("lowest"), F.max("RevisionNumber").alias("highest"))
        .where(F.col("lowest") < F.col("highest"))
    )
    return (
        sales.select(*REVISION_KEY, "ModifiedDate", "SalesAmount")
        .join(restated, list(LINE_KEY), "left_semi")
        .groupBy(*LINE_KEY)
        .agg(
            F.count_distinct("RevisionNumber").alias("revisions"),
            F.max_by("SalesAmount", first_order).alias("first_amount"),
            F.max_by("SalesAmount", last_order).alias("last_amount"),
        )
    )


def late_lines(sales: DataFrame, days: int = 30) -> DataFrame:
    """Line revisions changed more than ``days`` days after the order date.

    ``days_late`` is the number of whole days from order to change, rounded
    down.  Copies collapse to one row.
    """
    late = sales.where(F.col("ModifiedDate") > F.col("OrderDate") + F.make_interval(days=F.lit(days)))
    return (
        late.select(*REVISION_KEY, "OrderDate", "ModifiedDate")
        .distinct()
        .withColumn("days_late", F.timestamp_diff("DAY", F.col("OrderDate"), F.col("ModifiedDate")).cast("int"))
    )
