"""Join texts whose word n-grams overlap: Jaccard similarity by MinHash banding.

Each text is the set of its runs of five words.  Sets get a MinHash signature
cut into bands; texts that agree in a whole band are candidates.  The number and
length of the bands follow from the threshold and the recall wanted there.
Candidates are then compared on their full n-gram sets.

Texts with equal sets are joined first, and only one of each goes on.  Within a
band, candidates are compared as a block, and only counts and a spanning tree come
out, never a row per pair.  Large candidate groups are cut into blocks that meet
two by two.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.grouping import bounds, components, row_id, runs, unused
from dimflow.session import stage

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9995
MAX_BANDS = 36
BLOCK = 512


def choose_bands(threshold: float, recall: float, most: int = MAX_BANDS) -> tuple[int, int]:
    """Bands and rows per band: the longest bands whose number stays within ``most``.

    Two sets of similarity ``s`` agree in a band of ``r`` rows with probability
    ``s ** r``, and miss each other in all ``b`` bands with ``(1 - s ** r) ** b``.
    A threshold so low that ``most`` bands miss the recall is an error.
    """
    best = None
    for rows in range(1, 33):
        agree = threshold**rows
        bands = 1 if agree == 1 else math.ceil(math.log(1 - recall) / math.log1p(-agree))
        if bands <= most:
            best = (bands, rows)
    if best is None:
        raise ValueError(f"{most} bands cannot find pairs of similarity {threshold} with a recall of {recall}")
    return best


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words, in lower case.

    A shorter text is one run; empty texts have one n-gram, that of no words.
    """
    import xxhash

    digest = xxhash.xxh3_64_intdigest
    words = np.array([digest(w) for w in (text or "").lower().split()] or [0], np.uint64)
    n = max(1, len(words) - WORDS + 1)
    mixed = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(words))):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def _signatures(batches: Iterable[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(11)
    factors = random.integers(1, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    fold = random.integers(1, 2**63, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    number = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
    for batch in batches:
        keys, found = [], []
        for text in batch.column(1):
            s = shingles(text.as_py())
            least = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
            for i in range(0, len(s), 1024):
                drawn = s[i : i + 1024, None] * factors
                np.minimum(least, (drawn ^ (drawn >> np.uint64(31))).min(axis=0), out=least)
            band = ((least ^ (least >> np.uint64(33))).reshape(bands, rows) * fold).sum(axis=1, dtype=np.uint64) ^ number
            found.append((band * np.uint64(0x9E3779B97F4A7C15)).view(np.int64))
            weight = s * (s >> np.uint64(7) | np.uint64(1))
            keys.append([int(s.sum(dtype=np.uint64).view(np.int64)), int((weight ^ weight >> np.uint64(30)).sum(dtype=np.uint64).view(np.int64))])
        flat = np.concatenate(found) if found else np.zeros(0, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * bands, pa.int32()), pa.array(flat))
        a, b = zip(*keys) if keys else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(a, pa.int64()), pa.array(b, pa.int64()), lists], names=["doc_id", "set_a", "set_b", "bands"])


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingles(t.as_py()).tobytes() for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), *batch.columns[2:]], names=["doc_id", "grams", "copies", "groups"])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common values of each pair of sets."""
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[size[0], both], [both, size[1]]], np.float32)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    shared = count > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], place[column[keep]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(shared.sum()), 4096):  # a bounded part of the columns at a time
        a, b = np.searchsorted(column, (start, start + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[a:b], column[a:b] - start] = 1.0
        total += part @ part.T
    return total


def _compare(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Rows of candidate groups in; per text its number of links in the group and the root of its tree."""
    for table in runs(batches):
        keys, ids = table.column("key").to_numpy(), table.column("doc_id").to_numpy()
        again = np.append(False, (keys[1:] == keys[:-1]) & (ids[1:] == ids[:-1]))
        if again.any():  # repeated rows: ``copies`` counts them already
            table = table.filter(pa.array(~again))
            keys, ids = keys[~again], ids[~again]
        copies = table.column("copies").to_numpy()
        side, group = table.column("side").to_numpy(), table.column("group").to_numpy()
        grams, groups = table.column("grams").to_pylist(), table.column("others").to_pylist()
        out: list[tuple[int, int, int]] = []
        for start, end in bounds(keys):
            if end - start < 2:
                continue
            sets = [np.frombuffer(g, np.uint64) for g in grams[start:end]]
            size = np.array([len(s) for s in sets], np.float32)
            common = _overlaps(sets)
            near = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-3
            # Only texts of different blocks, where two blocks meet.
            part = side[start:end]
            if part.any():
                near &= part[:, None] != part[None, :]
            np.fill_diagonal(near, False)
            # A pair counts in the first of the groups that it shares.
            earlier = [{g for g in gs if g < group[start]} for gs in groups[start:end]]
            count = near.copy()
            for i, j in zip(*np.nonzero(np.triu(near))) if any(earlier) else ():
                if not earlier[i].isdisjoint(earlier[j]):
                    count[i, j] = count[j, i] = False
            links = count @ copies[start:end]
            root = np.arange(end - start)
            while True:  # least reachable row, neighbours first, then by jumps
                nearest = np.minimum(root, np.where(near, root[None, :], end).min(axis=1))
                nearest = nearest[nearest]
                if (nearest == root).all():
                    break
                root = nearest
            linked = np.flatnonzero(near.any(axis=1))
            out.extend(zip(ids[start + linked].tolist(), ids[start + root[linked]].tolist(), links[linked].tolist()))
        columns = [pa.array(c, pa.int64()) for c in (zip(*out) if out else ((), (), ()))]
        yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "links"])


def similar(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Per row of ``doc_id, text``: ``doc_id, class_id, links``.

    ``links`` is the number of other rows whose similarity is ``threshold`` or
    more, copies included.  Rows joined by links, directly or over others, share
    a ``class_id``, which is the id of one of them; a row without links is its own
    class.  Each pair of exactly that similarity is found with probability
    ``recall``, closer ones almost surely.

    Null and empty texts are alike, and unlike all others; so are texts under five
    words unless they are equal.  Case and white space do not count.  A repeated
    row is a copy like any other; rows that repeat an id should repeat its text.  A
    null id becomes a hash of the text, in the result too.  An empty table gives an
    empty result; other columns are not read.
    """
    bands, rows = choose_bands(threshold, recall)
    texts = docs.select(row_id().alias("doc_id"), F.col("text").cast("string"))
    signed, _ = stage(
        texts.mapInArrow(lambda b: _signatures(b, bands, rows), "doc_id long, set_a long, set_b long, bands array<long>"), "similar-signed"
    )
    equal = signed.groupBy("set_a", "set_b").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    equal, _ = stage(equal, "similar-equal")
    members = equal.select("doc_id", "copies", F.explode("bands").alias("band"))
    # Bands in which the same texts meet need one comparison only.
    met = members.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("who")).where("n > 1")
    met = met.groupBy("who", "n").agg(F.min("band").alias("band"))
    met, _ = stage(met.select("band", "n"), "similar-met")
    candidates = members.join(met, "band").groupBy("doc_id").agg(
        F.first("copies").alias("copies"), F.collect_list(F.struct("band", "n")).alias("groups")
    )
    candidates = candidates.select(F.col("doc_id").alias("_id"), "copies", "groups")
    grams = (
        texts.join(candidates, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "copies", "groups").mapInArrow(
            _sets, "doc_id long, grams binary, copies long, groups array<struct<band:long,n:long>>"
        )
    )
    blocks = F.ceil(F.col("g.n") / BLOCK)
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    spread = grams.select("doc_id", "grams", "copies", F.col("groups.band").alias("others"), F.explode("groups").alias("g"))
    spread = spread.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("meets"))
    low, high = F.least("own", "meets"), F.greatest("own", "meets")
    spread = spread.select(
        F.when(F.col("g.n") <= BLOCK, F.col("g.band")).otherwise(F.xxhash64("g.band", low, high)).alias("key"),
        F.col("g.band").alias("group"), "doc_id", "copies", "others", "grams",
        F.when(low == high, 0).when(F.col("own") == low, 1).otherwise(2).alias("side"),
    )
    compared = spread.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(lambda b: _compare(b, threshold), "a long, b long, links long")
    compared, _ = stage(compared, "similar-compared")
    roots = components(compared.select("a", "b"), "similar")
    links = compared.groupBy("a").agg(F.sum("links").alias("links"))
    found = equal.select("set_a", "set_b", "copies", "doc_id").join(links, F.col("doc_id") == F.col("a"), "left")
    found = found.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        F.col("set_a").alias("_a"), F.col("set_b").alias("_b"),
        F.coalesce("root", "doc_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    found, _ = stage(found, "similar-classes")
    joined = signed.select("doc_id", "set_a", "set_b").join(found, (F.col("set_a") == F.col("_a")) & (F.col("set_b") == F.col("_b")))
    return joined.select("doc_id", "class_id", "links")


def keep_one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class the row whose id names it stays.

    Of repeated rows, one stays.
    """
    key = unused(docs.columns, "_kept")
    named = similar(docs, threshold).where("doc_id = class_id").groupBy(F.col("doc_id").alias(key)).agg(F.count("*").alias("n"))
    named, _ = stage(named, "similar-kept")
    once, repeated = named.where("n = 1").select(key), named.where("n > 1").select(key)
    kept = docs.join(once, row_id() == F.col(key), "left_semi")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, row_id() == F.col(key), "left_semi").dropDuplicates(["doc_id", "text"]))
