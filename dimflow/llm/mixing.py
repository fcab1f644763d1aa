"""Mix document sources to target weights by weighted sampling without replacement.

Every source gets a word budget.  A source whose budget exceeds its size is
repeated in complete epochs first; what is left of the budget is filled with a
weighted random sample: each document draws an exponential key ``-ln(u) / w``
(``u`` from a hash of its id, ``w`` its quality weight), and documents are
taken in ascending key order until the budget is used (Efraimidis and
Spirakis).  Better documents tend to smaller keys, so they are taken first.

The order within a source is never built as a whole.  Keys fall into slices;
the words per slice are summed with map-side combining, a running sum over the
slices finds the one slice in which the budget ends, and only that slice is
sorted.  A source with a third of all rows therefore spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.grouping import row_id
from dimflow.session import stage

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
ROWS_PER_SLICE = 50_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A cheap quality weight in [0.05, 1]: the share of characters that are not ASCII marks or digits."""
    marks = "!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~0123456789"
    kept = F.try_divide(F.length(F.translate(text, marks, "")), F.length(text))
    return F.greatest(F.coalesce(kept, F.lit(0.0)), F.lit(0.05))


def source_targets(
    sizes: DataFrame, share: float, max_epochs: float, weights: tuple[float, ...] = SOURCE_WEIGHTS
) -> DataFrame:
    """Word budgets per source: ``source, source_size`` in, with ``target`` out.

    Sources take the given weights in turn, by code point order of their name,
    null last.  ``share`` times all words are split by weight; no source gets
    more than ``max_epochs`` times its size, and what it cannot use goes to the
    others by weight.  That split is ``min(cap, level * weight)`` for one common
    level.  In ascending order of ``cap / weight`` the capped sources come
    first, so running sums give the level.  The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    s = sizes.withColumn("_rank", F.row_number().over(by_name) - 1)
    s = s.withColumn("_w", F.element_at(turn, (F.col("_rank") % len(weights) + 1).cast("int")))
    s = s.withColumn("_cap", F.lit(float(max_epochs)) * F.col("source_size"))
    order = Window.orderBy(F.col("_cap") / F.col("_w"), "_rank")
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn(
        "_level",
        (F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        / F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing)),
    )
    # The first source that its level leaves below the cap sets the level for all that follow.
    s = s.withColumn("_open", F.when(F.col("_level") * F.col("_w") < F.col("_cap"), F.col("_level")))
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("_common", F.first("_open", ignorenulls=True).over(upto))
    target = F.coalesce(F.least(F.col("_common") * F.col("_w"), F.col("_cap")), F.col("_cap"))
    return s.select("source", "source_size", target.alias("target"))


def _drawn(quality: Column | None, seed: int) -> tuple[Column, Column]:
    """Size and exponential key of a document."""
    w = F.greatest(F.coalesce(quality if quality is not None else letter_share(F.col("text")), F.lit(0.0)), F.lit(1e-6))
    # 52 bits of the hash give u in (0, 1).
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id()), 12) + F.lit(0.5)) / F.lit(float(2**52))
    return word_count(F.col("text")).alias("_size"), (-F.log(u) / w).alias("_key")


def _slice() -> Column:
    """exp(-key) lies in (0, 1) and falls as the key grows: equal steps of it are the slices."""
    return F.floor((1 - F.exp(-F.col("_key"))) * F.col("_slices"))


def _budgets(rows: DataFrame, share: float, max_epochs: float, weights: tuple[float, ...]) -> DataFrame:
    """One row per source: its size and target, complete epochs, and the last document of the fractional one.

    ``rows`` has ``doc_id, source, _size, _key``.  All documents up to ``_last``, in
    the order of slice, key, id and size, are taken once more than ``_epochs``.
    """
    sizes = rows.groupBy("source").agg(F.sum("_size").alias("source_size"), F.count("*").alias("_n"))
    targets = source_targets(sizes.select("source", "source_size"), share, max_epochs, weights)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (
        targets.withColumn("_epochs", whole)
        .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
        .join(sizes.select(F.col("source").alias("_s"), "_n"), F.col("source").eqNullSafe(F.col("_s")))
        .withColumn("_slices", F.ceil(F.col("_n") / ROWS_PER_SLICE) * 8)
        .select(F.col("source").alias("_source"), "source_size", "target", "_epochs", "_rest", "_slices")
    )
    targets, _ = stage(targets, "mix-targets")
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_slice", _slice())
    per_slice = rows.groupBy("_source", "_slice", "_rest").agg(F.sum("_size").alias("_words"))
    running = Window.partitionBy("_source").orderBy("_slice")
    edges = (
        per_slice.withColumn("_upto", F.sum("_words").over(running))
        .withColumn("_from", F.col("_upto") - F.col("_words"))
        .where((F.col("_from") < F.col("_rest")) & (F.col("_rest") <= F.col("_upto")))
        .groupBy(F.col("_source").alias("_edge_source"))
        .agg(F.min("_slice").alias("_edge"), F.min_by("_from", "_slice").alias("_used"))
    )
    # Taking the document in which the budget ends, or not, leaves at most half of it too much or too little.
    order = Window.partitionBy("_edge_source").orderBy("_key", "doc_id", "_size")
    before = F.col("_used") + F.sum("_size").over(order) - F.col("_size")
    last = (
        rows.join(edges, F.col("_source").eqNullSafe(F.col("_edge_source")) & (F.col("_slice") == F.col("_edge")))
        .select("_edge_source", "_edge", "_rest", F.struct("_key", "doc_id", "_size").alias("_at"), (before + F.col("_size") / 2).alias("_middle"))
        .groupBy("_edge_source", "_edge")
        .agg(F.max(F.when(F.col("_middle") <= F.col("_rest"), F.col("_at"))).alias("_last"))
    )
    budgets = targets.join(last, F.col("_source").eqNullSafe(F.col("_edge_source")), "left")
    budgets, _ = stage(budgets.drop("_edge_source", "_rest"), "mix-budgets")
    return budgets


def _copies() -> Column:
    """How often the mix takes a document, by the budget of its source."""
    in_edge = (F.col("_slice") == F.col("_edge")) & (F.struct("_key", "doc_id", "_size") <= F.col("_last"))
    more = (F.col("_slice") < F.col("_edge")) | in_edge
    return F.col("_epochs") + F.coalesce(more, F.lit(False)).cast("long")


def mix(
    docs: DataFrame,
    share: float = 1.5,
    max_epochs: int = 2,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    quality: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target, taken``.

    ``docs`` has ``doc_id, text, source``; ``quality`` is an expression over its
    columns that gives a positive weight (default: :func:`letter_share`).
    ``taken`` is the number of words the mix takes from the document, a multiple
    of its size: ``taken / size`` copies belong in the mix.  The sample is the
    same for the same ids, texts and seed, however the rows are partitioned.

    Null or empty texts have size 0 and add nothing; null sources form one
    source.  Rows that repeat an id draw the same key and are ordered by size;
    without an id, a hash of the text takes its place.  An empty table gives an
    empty result.  Columns other than these three are not read.
    """
    rows, _ = stage(docs.select("doc_id", "source", *_drawn(quality, seed)), "mix-sizes")
    budgets = _budgets(rows, share, max_epochs, weights)
    rows = rows.join(budgets, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_slice", _slice())
    taken = (_copies() * F.col("_size")).cast("long").alias("taken")
    return rows.select("doc_id", F.col("_size").alias("size"), "source_size", "target", taken)


def mixed_documents(
    docs: DataFrame,
    share: float = 1.5,
    max_epochs: int = 2,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    quality: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as :func:`mix` takes it, columns unchanged.

    Every row is judged by its source's budget where it stands, so texts are not
    shuffled.  Documents without words carry nothing and are left out.
    """
    drawn = _drawn(quality, seed)
    rows, _ = stage(docs.select("doc_id", "source", *drawn), "mix-sizes")
    budgets = _budgets(rows, share, max_epochs, weights)
    rows = docs.select(F.struct("*").alias("_row"), "doc_id", "source", *drawn)
    rows = rows.join(budgets, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_slice", _slice())
    rows = rows.where(F.col("_size") > 0).select("_row", _copies().cast("int").alias("_copies")).where("_copies > 0")
    return rows.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")
