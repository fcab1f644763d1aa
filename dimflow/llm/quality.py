"""Classify document quality with a generalised additive model with pairwise interactions.

Each text becomes a row of numeric features.  The model is a sum of lookup
tables: one per feature, and one per selected pair of features.  They are learnt by
cyclic boosting: round after round, each feature in turn gets a very shallow tree
fitted to what is still unexplained, and its small steps are added to that
feature's table.  A text is scored by finding the bin of each feature and adding
the table entries, so every score can be read off the tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_bytes", "letters", "spaces", "digits", "marks", "rare_marks", "upper", "non_ascii", "lines_per_kb",
    "word_length", "long_words", "distinct_words", "most_common_word", "distinct_pairs", "distinct_lines",
    "marked_words", "sentence_ends", "upper_words", "letter_entropy",
)
TRAINING_ROWS = 40_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.1

_CLASS = np.zeros(256, np.uint8)  # 1 letter, 2 space, 3 digit, 4 common mark, 5 rare mark, 6 upper case, 7 beyond ASCII
_CLASS[33:127] = 5
for _marks, _kind in ((b" \t\r\n\f\v", 2), (b"0123456789", 3), (b".,;:'\"?!()-", 4)):
    _CLASS[list(_marks)] = _kind
_CLASS[ord("a") : ord("z") + 1], _CLASS[ord("A") : ord("Z") + 1], _CLASS[128:] = 1, 6, 7
_RARE_END = re.compile(r"[^\w\s.,;:!?'\")-]$|!!$|\?\?$")


def features(text: str | None) -> list[float]:
    """Numbers that describe the form of a text, from the whole of it; zeros for null and empty texts."""
    raw = (text or "").encode("utf-8", "replace")
    if not raw:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    kinds = np.bincount(_CLASS, weights=counts, minlength=8) / len(raw)
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    common: dict[str, int] = {}
    for w in words:
        common[w] = common.get(w, 0) + 1
    share = counts[counts > 0] / len(raw)
    return [
        float(np.log1p(len(raw))), kinds[1], kinds[2], kinds[3], kinds[4], kinds[5], kinds[6], kinds[7],
        1000 * len(lines) / len(raw), sum(map(len, words)) / n, sum(len(w) > 20 for w in words) / n, len(common) / n,
        max(common.values(), default=0) / n, len(set(zip(words, words[1:]))) / n, len(set(lines)) / len(lines),
        sum(_RARE_END.search(w) is not None for w in words) / n, (text.count(". ") + text.count(".\n") + 1) / n,
        sum(map(str.isupper, words)) / n, float(-(share * np.log2(share)).sum()),
    ]


def _tree(bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, size: int, leaves: int = 3) -> np.ndarray:
    """Steps per bin from a tree with few leaves: split the bin range where that explains most."""
    g = np.append(0.0, np.cumsum(np.bincount(bins, gradient, size)))
    h = np.append(0.0, np.cumsum(np.bincount(bins, hessian, size)))
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1.0)
    cuts = [0, size]
    for _ in range(leaves - 1):
        best = (1e-9, 0)
        for a, b in zip(cuts, cuts[1:]):
            at = np.arange(a + 1, b)
            if len(at):
                won = gain(a, at) + gain(at, b) - gain(a, b)
                best = max(best, (float(won.max()), int(at[won.argmax()])))
        if not best[1]:
            break
        cuts = sorted([*cuts, best[1]])
    steps = np.zeros(size)
    for a, b in zip(cuts, cuts[1:]):
        steps[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1.0)
    return steps


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``pairs`` maps two feature numbers to a table over both."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def coarse(self, bins: np.ndarray, i: int, j: int) -> np.ndarray:
        shrink = lambda k: bins[:, k] * PAIR_BINS // (len(self.edges[k]) + 1)
        return shrink(i) * PAIR_BINS + shrink(j)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row of features: add up the table entries."""
        bins = self.binned(x)
        total = self.base + sum(t[bins[:, i]] for i, t in enumerate(self.tables))
        total = total + sum(t[self.coarse(bins, i, j)] for (i, j), t in self.pairs.items())
        return 1.0 / (1.0 + np.exp(-np.clip(total, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS) -> AdditiveModel:
    """Boost one table per feature, then one for each of the pairs that explain most of the rest.

    Without rows, or with one label only, every score is the smoothed share of
    label 1 (0.5 without rows).
    """
    inner = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(x[:, i], inner)) if len(x) else np.zeros(0) for i in range(x.shape[1])]
    share = (y.sum() + 1.0) / (len(y) + 2.0)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if len(set(y.tolist())) < 2:
        return model
    bins = model.binned(x)
    total = np.full(len(y), model.base)

    def left() -> tuple[np.ndarray, np.ndarray]:
        p = 1.0 / (1.0 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            steps = RATE * _tree(bins[:, i], *left(), len(table))
            table += steps
            total += steps[bins[:, i]]
    gradient, hessian = left()
    size = PAIR_BINS**2
    gains = []
    for i in range(x.shape[1]):
        for j in range(i):
            both = model.coarse(bins, i, j)
            g, h = np.bincount(both, gradient, size), np.bincount(both, hessian, size)
            gains.append((float((g * g / (h + 1.0)).sum()), i, j))
    chosen = [(i, j, model.coarse(bins, i, j)) for _, i, j in sorted(gains, reverse=True)[:pairs]]
    model.pairs = {(i, j): np.zeros(size) for i, j, _ in chosen}
    for _ in range(rounds // 3):
        for i, j, both in chosen:
            gradient, hessian = left()
            steps = RATE * np.bincount(both, gradient, size) / (np.bincount(both, hessian, size) + 1.0)
            model.pairs[i, j] += steps
            total += steps[both]
    return model


def sample(labelled: DataFrame, seed: int = 3) -> DataFrame:
    """The rows that have a ``label``; of more than ``TRAINING_ROWS``, about as many, chosen by a hash of ``doc_id``."""
    rows = labelled.where("label IS NOT NULL")
    known = rows.count()
    if known > TRAINING_ROWS:  # the share that gives the bound, less a margin for chance
        keep = int((TRAINING_ROWS - 4 * TRAINING_ROWS**0.5) / known * 2**31)
        rows = rows.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**31)) < keep)
    return rows


def train(labelled: DataFrame, seed: int = 3) -> AdditiveModel:
    """Fit a model to the :func:`sample` of rows of ``doc_id, text, label`` (0 or 1).

    Features are computed by the executors and only numbers reach the driver.
    Null labels teach nothing.
    """
    rows = sample(labelled, seed)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()) for t in batch.column(0)]
            columns = [pa.array(found, pa.list_(pa.float64())), batch.column(1), batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, names=["x", "y", "doc_id"])

    read = rows.select(F.col("text").cast("string"), F.col("label").cast("double"), F.col("doc_id").cast("long"))
    found = sorted(read.mapInArrow(run, "x array<double>, y double, doc_id long").collect(), key=lambda r: (r["doc_id"] or 0, r["x"], r["y"]))
    x = np.array([r["x"] for r in found], float).reshape(-1, len(FEATURES))
    return fit(x, np.array([r["y"] for r in found], float))


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, score`` per row of ``doc_id, text``: the probability, 0 to 1, of good quality.

    Null texts count as empty; empty texts get the score of their all-zero
    features.  Repeated rows get equal scores.  Other columns are not read.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([features(t.as_py()) for t in batch.column(1)], float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x), pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, threshold: float) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with their columns unchanged."""
    names = docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = names.index("text")
        for batch in batches:
            x = np.array([features(t.as_py()) for t in batch.column(at)], float).reshape(-1, len(FEATURES))
            yield batch.filter(pa.array(model.score(x) >= threshold))

    return docs.mapInArrow(run, docs.schema)
