"""Version history of a table from its successive extracts, whatever order they arrive in.

An extract says what held on one day, and so, for all we know, until the day of
the next extract.  Adding extracts therefore overwrites the time from their days to the
next known day each, and periods that touch and agree become one.  The result
depends on which extracts are known, not on when they came.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.operators.digests import digest_pair

DAY, START, END = "extract_day", "StartDate", "EndDate"
Day = dt.datetime


def overwritten(new: Iterable[Day], known: Iterable[Day]) -> list[tuple[Day, Day | None]]:
    """For each new day, the time until the next day that any extract tells about; open for the last one."""
    new = set(new)
    days = sorted(new | set(known))
    return [(day, after) for day, after in zip(days, [*days[1:], None]) if day in new]


def kept(spans: Sequence[tuple[Day, Day | None]]) -> list[tuple[Day | None, Day | None]]:
    """The times between ``spans``, which are in order; ``None`` where time has no beginning or end."""
    gaps: list[tuple[Day | None, Day | None]] = []
    start: Day | None = None
    for a, b in spans:
        if a != start:
            gaps.append((start, a))
        start = b
    return gaps if spans and start is None else [*gaps, (start, None)]


def merge_touching(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join periods of a key that follow each other without a gap and agree in all other columns (NULL equals NULL)."""
    values = [c for c in periods.columns if c not in (*keys, START, END)]
    in_order = Window.partitionBy(*keys).orderBy(START)
    goes_on = (F.lag(END).over(in_order) == F.col(START)) & (F.lag("_values").over(in_order) == F.col("_values"))
    marked = periods.withColumn("_values", digest_pair(values)).withColumns({
        "_goes_on": F.coalesce(goes_on, F.lit(False)),
        "_end_before": F.lag(END).over(in_order),
        "_last_end": F.last(END).over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    })
    first = marked.where("NOT _goes_on")
    end = F.when(F.lead(START).over(in_order).isNull(), F.col("_last_end")).otherwise(F.lead("_end_before").over(in_order))
    return first.withColumn(END, end).select(*periods.columns)


def add_extracts(history: DataFrame | None, extracts: DataFrame, keys: Sequence[str], new: Iterable[Day], known: Iterable[Day]) -> DataFrame:
    """``history`` with further extracts.

    ``extracts`` has the table's columns and ``extract_day``; ``new`` lists the days
    it covers, also those on which the table was empty, and ``known`` those of all
    extracts added before.  A day that is known already is replaced.  The history has the
    table's columns, ``StartDate`` and ``EndDate`` (NULL while the last extract still holds it).
    """
    spark, spans = extracts.sparkSession, overwritten(new, known)
    until = spark.createDataFrame(spans, f"{DAY} timestamp_ntz, {END} timestamp_ntz")
    arrived = extracts.dropDuplicates([*keys, DAY]).join(F.broadcast(until), DAY).withColumnRenamed(DAY, START)
    if history is None:
        return merge_touching(arrived, keys)
    moment = lambda t: F.lit(t).cast("timestamp_ntz")
    gaps = F.array(*[F.struct(moment(a).alias("a"), moment(b).alias("b")) for a, b in kept(spans)])
    # greatest() and least() skip NULLs, so open ends give way.
    pieces = F.transform(gaps, lambda g: F.struct(F.greatest(F.col(START), g["a"]).alias(START), F.least(F.col(END), g["b"]).alias(END)))
    left = F.explode(F.filter(pieces, lambda p: p[END].isNull() | (p[START] < p[END])))
    others = [c for c in history.columns if c not in (START, END)]
    remaining = history.select(*others, left.alias("_piece")).select(*others, "_piece.*")
    return merge_touching(remaining.unionByName(arrived.select(*remaining.columns)), keys)
