"""Find and remove passages that occur more than once in a corpus, byte for byte.

Every position of every text starts a suffix; a passage repeats where two
suffixes agree in their first ``length`` bytes, 400 by default.  Suffixes are dealt
into buckets by content: the bucket is the 64-byte string with the least hash among
those in the suffix's first ``length`` bytes.  Equal passages fall into the same bucket,
and neighbouring suffixes mostly share one, so a bucket's suffixes come in ranges
(of about 170 for 400 bytes) and one row describes a range.

Ranges settle step by step, with less text each time.  A bucket with one range
repeats nothing.  Ranges that are equal as a whole repeat everywhere.  Only ranges at
the edge of a repeated passage are left; their text is sorted one bucket at a time.
There, suffixes that agree in their first bytes are told apart by ranks prepared
for a difference cover: a sample of positions such that any two suffixes reach
sampled positions after the same few bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.grouping import bounds, row_id, runs, unused
from dimflow.session import stage

LENGTH = 400
GRAM = 64
#: Any two positions, moved by the same number of steps under ``PERIOD``, fall on these remainders.
COVER, PERIOD = (0, 1, 3), 7
#: Buckets with more distinct ranges than this are sorted by all tasks together.
LARGE_BUCKET = 4096
#: Small buckets are sorted together up to about so much text; sorting takes some 50 times as much memory.
SORTED_BYTES = 2_000_000


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ (a >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def names(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit names of the strings of ``GRAM`` and of ``length`` bytes at each position where they fit."""
    n = len(raw)
    if n < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    level = np.empty(n - 7, np.uint64)
    for k in range(8):
        part = np.frombuffer(raw, "<u8", count=(n - k) // 8, offset=k)
        level[k::8] = part
    by_size = {8: level}
    size = 8
    while 2 * size <= length:
        level = _mix(level[:-size], level[size:])
        size *= 2
        by_size[size] = level
    # Two strings of the largest size, at the start and at the end, cover the whole.
    return by_size[GRAM], _mix(level[: n - length + 1], level[length - size :])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:])


def _spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    step = np.diff(np.concatenate(([0], mask.astype(np.int8), [0])))
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def _repeats(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    ordered = np.sort(values)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return np.zeros(len(values), bool)
    at = np.searchsorted(again, values)
    return again[np.minimum(at, len(again) - 1)] == values


def _words(raw: bytes) -> np.ndarray:
    """The eight bytes at each position as one number; those at the end are filled with zeros."""
    padded, found = raw + bytes(15), np.empty(len(raw) + 7, np.uint64)
    for k in range(8):
        found[k::8] = np.frombuffer(padded, "<u8", count=len(found[k::8]), offset=k)
    return found[: len(raw)]


def _rank(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.uint64)


def cover_ranks(words: np.ndarray, periods: int) -> np.ndarray:
    """For each sampled position, the rank of the ``periods * PERIOD`` bytes from there; 0 elsewhere.

    A sampled position stays one when moved by ``PERIOD``, so ranks of strings
    of twice the length follow from pairs of ranks.
    """
    first = [words[d::PERIOD] & np.uint64(2**56 - 1) for d in COVER]
    cuts = np.cumsum([len(f) for f in first])[:-1]
    by_size = {1: np.split(_rank(np.concatenate(first)), cuts)}

    def joined(a: list[np.ndarray], b: list[np.ndarray], step: int) -> list[np.ndarray]:
        pairs = [(x << np.uint64(32)) | np.append(y[step:], np.zeros(min(step, len(y)), np.uint64)) for x, y in zip(a, b)]
        return np.split(_rank(np.concatenate(pairs)), cuts)

    size = 1
    while 2 * size <= periods:
        by_size[2 * size] = joined(by_size[size], by_size[size], size)
        size *= 2
    whole, reach = by_size[size], size
    while reach < periods:
        size = 1 << ((periods - reach).bit_length() - 1)
        whole, reach = joined(whole, by_size[size], reach), reach + size
    found = np.zeros(len(words), np.uint64)
    for d, ranks in zip(COVER, whole):
        found[d::PERIOD] = ranks
    return found


def repeated_suffixes(raw: bytes, at: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which of the suffixes at these positions agree with another of them in ``length`` bytes."""
    words = _words(raw)
    periods = (length - PERIOD + 1) // PERIOD  # as many as fit after any step to the cover
    ranks = cover_ranks(words, periods)
    ends = _rank((_rank(words[at]) << np.uint64(32)) | _rank(words[at + length - 8]))
    if periods * PERIOD < length - 8:  # a few bytes before the last eight are in neither
        ends = _rank((ends << np.uint64(32)) | _rank(words[at + length - 16]))
    again = np.zeros(len(at), bool)
    for step in range(PERIOD):  # suffixes that reach the cover after as many bytes compare by what follows there
        mine = np.flatnonzero(np.isin((at + step) % PERIOD, COVER))
        again[mine] |= _repeats((ends[mine] << np.uint64(32)) | ranks[at[mine] + step])
    return again


def _ranges(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Per text: its ranges of suffixes with bucket and name, and, without a bucket, what repeats inside the text."""
    width = length - GRAM + 1
    for batch in batches:
        out: list[list[np.ndarray]] = [[] for _ in range(6)]
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            grams, long = names((text.as_py() or "").encode("utf-8", "replace"), length)
            if not len(long):
                continue
            bucket = _least(grams, width)
            starts = np.append(0, np.flatnonzero(bucket[1:] != bucket[:-1]) + 1)
            ends = np.append(starts[1:], len(long))
            if (ends - starts > width).any():  # periodic text: no range is longer than the names of its ends reach
                starts = np.concatenate([np.arange(a, b, width) for a, b in zip(starts, ends)])
                ends = np.append(starts[1:], len(long))
            name = _mix(long[starts], long[ends - 1]) + (ends - starts).astype(np.uint64)
            inner, inner_end = _spans(_repeats(long))
            k, m = len(starts), len(inner)
            filler = np.zeros(m, np.uint64)
            for column, values in zip(out, (
                np.full(k + m, doc_id if doc_id is not None else -1), np.append(bucket[starts], filler), np.append(name, filler),
                np.append(starts, inner), np.append(ends, inner_end), np.append(np.zeros(k, bool), np.ones(m, bool)),
            )):
                column.append(values)
        if out[0]:
            doc, key, name, start, end, done = (np.concatenate(c) for c in out)
            arrays = [doc.astype(np.int64), key.view(np.int64), name.view(np.int64), start.astype(np.int32), end.astype(np.int32), done]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["doc_id", "key", "name", "start", "end", "done"])


def _contexts(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text that each range's suffixes read."""
    for batch in batches:
        out = []
        for doc_id, text, found in zip(*(batch.column(i) for i in range(3))):
            raw = (text.as_py() or "").encode("utf-8", "replace")
            out.extend((r["key"], doc_id.as_py(), r["start"], r["settled"], r["large"], raw[r["start"] : r["end"] + length - 1]) for r in found.as_py())
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.bool_(), pa.binary())
        columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, kinds)]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "doc_id", "start", "settled", "large", "context"])


def _suffixes(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, position within the row's range, and position in the joined texts of every suffix of some contexts."""
    size = np.array([len(t) - length + 1 for t in texts], np.int64)
    first = np.cumsum(size + length - 1) - (size + length - 1)
    row = np.repeat(np.arange(len(texts)), size)
    at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    return row, at, first[row] + at


def _portions(table: pa.Table) -> Iterator[pa.Table]:
    """A table of whole buckets, cut between buckets into portions of about ``SORTED_BYTES`` or one bucket each."""
    size = np.append(0, np.cumsum(pc.binary_length(table.column("context")).to_numpy()))
    start = 0
    for first, end in bounds(table.column("key").to_numpy()):
        if first > start and size[end] - size[start] > SORTED_BYTES:
            yield table.slice(start, first - start)
            start = first
    yield table.slice(start)


def _sort_buckets(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of whole buckets; out come the runs that repeat in ranges not yet settled."""
    for table in (portion for whole in runs(batches) for portion in _portions(whole)):
        texts = table.column("context").to_pylist()
        row, at, place = _suffixes(texts, length)
        again = repeated_suffixes(b"".join(texts), place, length) & ~np.asarray(table.column("settled").to_numpy(), bool)[row]
        row, at = row[again], at[again]
        if not len(row):
            continue
        new = np.append(True, (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(row)) - 1
        start = table.column("start").to_numpy()[row[first]] + at[first]
        columns = [table.column("doc_id").to_numpy()[row[first]], start.astype(np.int32), (start + at[last] - at[first] + 1).astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "start", "end"])


def _list_suffixes(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            texts = part.column("context").to_pylist()
            row, at, place = _suffixes(texts, length)
            name = names(b"".join(texts), length)[1][place]
            columns = [part.column(k).to_numpy(zero_copy_only=False)[row] for k in range(4)]
            columns[2] = (columns[2] + at).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, name.view(np.int64))], names=["key", "doc_id", "start", "settled", "name"])


def repeated_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, start, end``: positions from ``start`` to before ``end`` start ``length`` bytes that occur elsewhere.

    ``docs`` has ``doc_id`` and ``text``; rows that repeat an id must repeat its
    text, and a null id becomes a hash of the text.  Positions count bytes of the text
    in UTF-8.  The result has few rows per text; they may overlap.
    """
    if length < GRAM:
        raise ValueError(f"passages have at least {GRAM} bytes, not {length}")
    texts = docs.select(row_id().alias("doc_id"), F.col("text").cast("string"))
    span = ("doc_id", "start", "end")
    ranges, _ = stage(texts.mapInArrow(lambda b: _ranges(b, length), "doc_id long, key long, name long, start int, end int, done boolean"), "repeats-ranges")
    open_ranges = ranges.where("NOT done").drop("done")
    buckets = open_ranges.groupBy("key").agg(F.count("*").alias("n"), (F.min("name") == F.max("name")).alias("alike"))
    buckets, _ = stage(buckets.where("n > 1").drop("n"), "repeats-buckets")
    shared, _ = stage(open_ranges.join(buckets, "key"), "repeats-shared")
    mixed = shared.where("NOT alike")
    kinds = mixed.groupBy("key", "name").agg(F.count("*").alias("n"), F.min(F.struct(*span)).alias("one"))
    kinds, _ = stage(kinds, "repeats-kinds")
    equal = mixed.join(kinds.where("n > 1").select("key", "name"), ["key", "name"])
    sizes = kinds.groupBy("key").agg((F.count("*") > LARGE_BUCKET).alias("large"))
    asked = kinds.join(sizes, "key").groupBy(F.col("one.doc_id").alias("_id")).agg(
        F.collect_list(F.struct("key", "one.start", "one.end", (F.col("n") > 1).alias("settled"), "large")).alias("found")
    )
    contexts = texts.join(asked, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "found").mapInArrow(
        lambda b: _contexts(b, length), "key long, doc_id long, start int, settled boolean, large boolean, context binary"
    )
    contexts, _ = stage(contexts, "repeats-contexts")
    small = contexts.where("NOT large").repartition("key").sortWithinPartitions("key")
    edges = small.mapInArrow(lambda b: _sort_buckets(b, length), "doc_id long, start int, end int")
    listed = contexts.where("large").select("key", "doc_id", "start", "settled", "context").mapInArrow(
        lambda b: _list_suffixes(b, length), "key long, doc_id long, start int, settled boolean, name long"
    )
    again = listed.groupBy("key", "name").agg(F.count("*").alias("n")).where("n > 1").select("key", "name")
    more = listed.where("NOT settled").join(again, ["key", "name"]).select("doc_id", "start", (F.col("start") + 1).alias("end"))
    parts = [ranges.where("done"), shared.where("alike"), equal, edges, more]
    found = parts[0].select(*span)
    for p in parts[1:]:
        found = found.unionByName(p.select(*span))
    return found


def _cut(raw: bytes, found: list[dict], length: int) -> tuple[bytes, int, int]:
    """What is left of a text, the number of bytes removed and of the places they were in."""
    cover = sorted((r["start"], min(len(raw), r["end"] + length - 1)) for r in found)
    kept, at, removed, spans, reach = [], 0, 0, 0, -1
    for start, end in cover:
        if start > reach:
            spans += 1
            kept.append(raw[at:start])
        removed += max(0, end - max(start, at))
        at = reach = max(at, end)
    kept.append(raw[at:])
    return b"".join(kept), removed, spans


def _with_spans(rows: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """``rows`` with what repeats in each text as a last column; null where nothing does."""
    key, found = unused(rows.columns, "_id"), unused(rows.columns, "_spans")
    spans = repeated_starts(docs, length).groupBy(F.col("doc_id").alias(key)).agg(F.collect_list(F.struct("start", "end")).alias(found))
    return rows.join(spans, row_id() == F.col(key), "left").select(*rows.columns, found)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every passage of ``length`` bytes that occurs more than once, at all its places.

    Per row of ``doc_id, text``: ``doc_id, n_bytes, n_removed, n_spans,
    kept_sha256``.  Passages are sought in the input as it is, across all texts
    and within each; they never span two texts, and may overlap.

    Null texts count as empty; texts under ``length`` bytes stay whole.  Repeated
    rows repeat each other's passages.  An empty table gives an empty result.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                raw = (text.as_py() or "").encode("utf-8", "replace")
                kept, removed, places = _cut(raw, spans.as_py() or [], length)
                out.append((len(raw), removed, places, hashlib.sha256(kept).hexdigest()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return _with_spans(texts, docs, length).mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages of ``length`` bytes or more cut from ``text``, ``n_chars`` (if there) to match, and other columns unchanged.

    Characters cut in half are dropped.
    """
    names = docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch.columns))
            texts, spans = columns["text"].to_pylist(), batch.column(len(names))
            changed = [i for i, s in enumerate(spans) if s.is_valid]
            for i in changed:
                texts[i] = _cut(texts[i].encode("utf-8", "replace"), spans[i].as_py(), length)[0].decode("utf-8", "ignore")
            columns["text"] = pa.array(texts, columns["text"].type)
            if "n_chars" in columns:
                sizes = columns["n_chars"].to_pylist()
                for i in changed:
                    sizes[i] = len(texts[i])
                columns["n_chars"] = pa.array(sizes, columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=names)

    return _with_spans(docs, docs, length).mapInArrow(run, docs.schema)
