"""Helpers for work on groups of rows: grouped batches, repeated keys, connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.session import stage


def row_id() -> Column:
    """``doc_id`` as a long; rows without one get a hash of their text, so that they take part too."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string")))


def unused(names: Iterable[str], stem: str) -> str:
    """``stem``, lengthened until none of these columns has that name."""
    taken = {n.lower() for n in names}
    while stem in taken:
        stem += "_"
    return stem


def runs(batches: Iterable[pa.RecordBatch], key: str = "key") -> Iterator[pa.Table]:
    """Whole groups of rows with equal ``key`` (a long), from batches sorted by it.

    Small groups come out many to a table: a table never splits a group, and
    callers find the groups in it with :func:`bounds`.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        k = batch.column(batch.schema.get_field_index(key)).to_numpy()
        last = int(np.searchsorted(k, k[-1], side="left"))
        if held and (last or held[-1].column(held[-1].schema.get_field_index(key))[-1].as_py() != k[0]):
            # What is held ends here, with the rows that belong to its last group.
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def bounds(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal values."""
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)])


def components(edges: DataFrame, label: str) -> DataFrame:
    """``node, root``: connected components of ``edges`` with columns ``a, b`` (longs).

    Each pass maps every node to the neighbour with the least hash, itself
    included, and contracts the graph accordingly; hashes differ by pass, so long
    chains shrink by a constant share each time.  ``root`` is a node of the
    component.  Nodes without an edge to another node do not appear.  Tables
    between passes are written to the shared work folder, so a lost executor
    costs no earlier pass.
    """
    both = edges.where("a <> b").select("a", "b")
    left, _ = stage(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), f"{label}-edges")
    roots = None
    turn = 0
    while not left.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c), c.alias("id"))
        nearest = left.groupBy("a").agg(F.least(F.min(order(F.col("b"))), order(F.col("a")))["id"].alias("to"))
        nearest, _ = stage(nearest.select(F.col("a").alias("node"), "to"), f"{label}-near")
        if roots is None:
            roots = nearest.select("node", F.col("to").alias("root"))
        else:
            step = nearest.select(F.col("node").alias("_n"), "to")
            roots = roots.join(step, F.col("root") == F.col("_n"), "left").select("node", F.coalesce("to", "root").alias("root"))
            roots, _ = stage(roots, f"{label}-roots")
        a = nearest.select(F.col("node").alias("a"), F.col("to").alias("x"))
        b = nearest.select(F.col("node").alias("b"), F.col("to").alias("y"))
        contracted = left.join(a, "a").join(b, "b").where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b"))
        left, _ = stage(contracted.distinct(), f"{label}-edges")
        turn += 1
    if roots is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
