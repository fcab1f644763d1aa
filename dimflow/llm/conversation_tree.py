"""The tree of shared beginnings of conversations.

Conversations that start with the same turns share the nodes of those turns, as
when many chats start with one system prompt.  Turns become columns of ids, by
position, and one ``ROLLUP`` over them aggregates all beginnings together;
``grouping_id`` tells how many turns a row stands for.  A long conversation goes
on in further rows, each keyed by the node that the row before it ends in, so one
aggregation covers conversations of any length.

Each node is owned by its smallest conversation, and what a conversation
owns is one path down to its end.  Sums over a subtree are therefore sums over its
conversations' paths, which a second ``ROLLUP`` adds up, less the part of the
owner's path above the node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.session import stage

#: Turn columns per row.
WIDTH = 8
STEPS = range(1, WIDTH + 1)
NODE = ("depth", "node_a", "node_b")


def _turn_rows(turns: DataFrame, others: DataFrame | None) -> DataFrame:
    """One row per conversation and ``WIDTH`` turns: ids and text lengths by position, and the node before them.

    A turn's id is two 64-bit hashes of its place, role and text.  A node is the
    exclusive or of the ids on its way, so it needs no join with the node before.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.lit(True).alias("said"), F.char_length(text).alias("chars"),
        *[F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in ((1, "a"), (2, "b"))],
    )
    if others is not None:  # sorted behind all turns, so that places stay as they are
        said = said.unionByName(others.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(False).alias("said")), allowMissingColumns=True)
    in_order = Window.partitionBy("conv_id").orderBy(F.desc("said"), F.asc_nulls_first("turn"), "role", "a")
    placed = said.withColumn("place", F.when(F.col("said"), F.row_number().over(in_order) - 1))
    placed = placed.withColumns({name: F.xxhash64(F.lit(seed), "place", "a", "b") for seed, name in ((1, "a"), (2, "b"))})
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumns({f"before_{c}": F.bit_xor(F.when(F.col("said"), F.col(c))).over(so_far).bitwiseXOR(F.col(c)) for c in "ab"})
    slot = F.col("place") % WIDTH
    at = lambda column, k: F.max(F.when(slot == k, F.col(column)))
    return placed.groupBy("conv_id", F.coalesce(F.floor(F.col("place") / WIDTH), F.lit(0)).alias("part")).agg(
        F.count("place").alias("turns"), *[F.coalesce(at(f"before_{c}", 0), F.lit(0)).alias(f"before_{c}") for c in "ab"],
        *[at(c, k - 1).alias(f"{c}{k}") for k in STEPS for c in ("a", "b", "chars")],
    )


def _xor(ids: str) -> str:
    """Exclusive or of a row's turn ids; those that are null do not count."""
    return " ^ ".join(f"coalesce({ids}{k}, 0L)" for k in STEPS)


def _last(column: str) -> str:
    return f"coalesce({', '.join(f'{column}{k}' for k in reversed(STEPS))}, 0L)"


def _rolled_up(rows: DataFrame, *measures: str) -> DataFrame:
    """``measures`` per node, over the conversations that start with it; ``conv_id`` is the smallest of them."""
    turns = ", ".join(f"(a{k}, b{k}, chars{k})" for k in STEPS)
    keys = ["part", "before_a", "before_b", *[f"a{k}, b{k}, chars{k}" for k in STEPS]]
    beginnings = rows.sparkSession.sql(
        f"""
        SELECT {", ".join(keys)}, {WIDTH} - bit_count(grouping_id()) DIV 3 AS steps, min(conv_id) AS conv_id, {", ".join(measures)}
        FROM {{rows}} GROUP BY part, before_a, before_b, ROLLUP ({turns})
        """,
        rows=rows,
    )
    # Shorter conversations have no turn at a deeper step, and later parts repeat the node they go on from.
    filled = " + ".join(f"int(a{k} IS NOT NULL)" for k in STEPS)
    return beginnings.where(f"steps = {filled} AND (steps > 0 OR part = 0)").selectExpr(
        "conv_id", f"int(part * {WIDTH} + steps) AS depth",
        *[f"before_{c} ^ {_xor(c)} AS node_{c}" for c in "ab"], *[f"before_{c} ^ {_xor(c)} ^ {_last(c)} AS above_{c}" for c in "ab"],
        f"bigint({_last('chars')}) AS chars", *[m.rsplit(" AS ", 1)[1] for m in measures],
    )


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring conversations that end in the same node become one row, with their ids joined by commas."""
    for batch in batches:
        out: list[tuple] = []
        node, ids = None, []
        for *where, conv in zip(*(c.to_pylist() for c in batch.columns)):
            if where != node and ids:
                out.append((*node, ids[0], ",".join(map(str, ids))))
                ids = []
            node = where
            ids.append(conv)
        if ids:
            out.append((*node, ids[0], ",".join(map(str, ids))))
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, kinds)], names=[*NODE, "first", "ids"])


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feed each node's lists of ids, which come in order, to one digest; the whole list is never held."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        out: list[tuple] = []
        for *where, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4))):
            if where == node:
                digest.update(b",")
            else:
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = where, hashlib.sha256()
            digest.update(ids.encode())
        if out:
            yield _digest_batch(out)
    if node:
        yield _digest_batch([(*node, digest.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=[*NODE, "ends_sha256"])


def _ends(rows: DataFrame) -> DataFrame:
    """Per node in which conversations end: SHA-256 of their ids, ascending and joined by commas.

    Ids are joined where they lie before they meet, so a node in which a large
    share of all conversations ends gets few rows.
    """
    whole = [F.bit_xor(F.expr(_xor(c))).alias(f"node_{c}") for c in "ab"]
    ended = rows.groupBy("conv_id").agg(F.sum("turns").cast("int").alias("depth"), *whole).select(*NODE, "conv_id")
    ended, _ = stage(ended, "conversation-ends")
    lists = ended.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        _joined, "depth int, node_a long, node_b long, first long, ids string"
    )
    return lists.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(_digests, "depth int, node_a long, node_b long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``conv_id, turn, role, text``.

    A node of depth ``d`` is a sequence of ``d`` turns (role and text) that some
    conversation starts with; the root has depth 0.  Columns:

    * ``conv_id``: the smallest conversation that starts with it, ``parent_conv_id``: that of the node above (null for the root);
    * ``depth``, ``n_convs`` (conversations that start with it), ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself included);
    * ``saved_tokens``: characters that its subtree stores once instead of once per conversation;
    * ``ends_sha256``: digest of the ids, in ascending order, of the conversations that end here.

    Turns are ordered by ``turn``, null first, and equal ones by role and then
    by a hash of the text, so repeated rows follow each other as turns of their own.
    Null roles and texts count as empty.  Rows without a ``conv_id`` belong to no
    conversation and are left out.  ``conversations`` may name more ids, which
    count as conversations without turns if no row has them.  Without any
    conversation the result is empty.
    """
    rows, _ = stage(_turn_rows(turns, conversations), "conversation-rows")
    nodes, _ = stage(_rolled_up(rows, "count(*) AS n_convs"), "conversation-nodes")
    shared = (F.col("n_convs") - 1) * F.col("chars")
    top = lambda c: F.min_by(c, "depth").alias(f"top_{c}")
    paths = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("depth").alias("end"), F.sum(shared).alias("saved"), top("above_a"), top("above_b"))
    above = nodes.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("top"), F.col("node_a").alias("top_above_a"), F.col("node_b").alias("top_above_b"))
    paths, _ = stage(paths.join(above, ["top", "top_above_a", "top_above_b"], "left"), "conversation-paths")
    # The root has no node above; no other top is without one.
    branches = paths.where("top > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("top") - 1).alias("depth")).agg(F.count("*").alias("branches"))
    branches, _ = stage(branches, "conversation-branches")
    branched_end = branches.select("conv_id", F.col("depth").alias("end"), F.lit(0).alias("is_leaf"))
    owned = paths.join(branched_end, ["conv_id", "end"], "left").select("conv_id", "saved", F.coalesce("is_leaf", F.lit(1)).alias("is_leaf"))
    sums = _rolled_up(rows.join(owned, "conv_id", "left"), "coalesce(sum(saved), 0) AS saved", "coalesce(sum(is_leaf), 0) AS n_leaves")
    down: Column = F.sum(shared).over(Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1))
    return (
        nodes.withColumn("higher", F.coalesce(down, F.lit(0)))
        .join(sums.select("conv_id", "depth", "saved", "n_leaves"), ["conv_id", "depth"])
        .join(branches, ["conv_id", "depth"], "left")
        .join(paths.select("conv_id", "top", "end", "parent_conv_id"), "conv_id")
        .join(_ends(rows), list(NODE), "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"),
            F.when(F.col("depth") == F.col("top"), F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
            (F.coalesce("branches", F.lit(0)) + F.when(F.col("depth") < F.col("end"), 1).otherwise(0)).alias("n_children"),
            F.col("n_leaves").cast("long").alias("n_leaves"), (F.col("saved") - F.col("higher")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
