"""Find stretches of words that repeat with a period, and cut them to one period.

A run is a longest stretch in which words one period apart are equal, such as
a line that a broken page repeats over and over.  Runs are found while words are
appended.  On level ``k``, for periods from ``2**k`` to below ``2**(k + 1)``, each
completed block of ``2**k`` words and the block after it form a catcher.  With
each appended word a suffix of that length ends, and is compared with the one
catcher that lies a period of the level before it.  Where both agree, a square
(the same words twice in a row) has been caught.  Squares of neighbouring
catchers merge into a run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run holds its period at least so many times; catchers see no shorter ones.
LEAST_REPEATS = 4
LEAST_WORDS = 6
APPENDED = 65_536


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One name for two names that follow each other."""
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25) + b
    x = (x ^ (x >> np.uint64(28))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Level:
    """The catchers of one range of periods, from ``2**k`` to below ``2**(k + 1)``."""

    def __init__(self, k: int):
        self.k, self.size = k, 1 << k
        self.waiting = np.zeros(0, np.uint64)  # names of single blocks whose next block is not complete
        self.held, self.first = np.zeros(0, np.uint64), 0  # names of the latest suffixes, from position ``first`` on
        self.caught = -1
        #: ``[first catcher, last catcher, period]`` of squares that merged.
        self.squares: list[list[int]] = []

    def append(self, blocks: np.ndarray) -> np.ndarray:
        """Take the names of the blocks that ended, and return those of the suffixes of twice their length."""
        blocks = np.concatenate((self.waiting, blocks))
        self.waiting = blocks[-self.size :]
        fresh = _pair(blocks[: -self.size], blocks[self.size :])
        start = self.first + len(self.held)
        held = np.concatenate((self.held, fresh))
        at = np.arange(max(start, self.size), start + len(fresh))
        before = ((at >> self.k) - 1) << self.k
        hit = np.flatnonzero(held[at - self.first] == held[before - self.first])
        if len(hit):
            self._catch(before[hit], (at - before)[hit])
        keep = min(len(held), 2 * self.size)
        self.held, self.first = held[len(held) - keep :], self.first + len(held) - keep
        return fresh

    def _catch(self, catcher: np.ndarray, period: np.ndarray) -> None:
        """Merge new squares.  Only a catcher's first one counts: later ones within a run are multiples of its period."""
        new = np.append(catcher[0] != self.caught, catcher[1:] != catcher[:-1])
        catcher, period = catcher[new], period[new]
        if not len(catcher):
            return
        self.caught = int(catcher[-1])
        cuts = np.flatnonzero((np.diff(catcher) != self.size) | (np.diff(period) != 0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(catcher)]):
            first, last, q = int(catcher[a]), int(catcher[b - 1]), int(period[a])
            if self.squares and self.squares[-1][1:] == [first - self.size, q]:
                self.squares[-1][1] = last
            else:
                self.squares.append([first, last, q])


class RunFinder:
    """Runs of a growing sequence of words, given as numbers; equal words have equal numbers."""

    def __init__(self) -> None:
        self.words = np.zeros(0, np.int64)
        self.levels: list[Level] = []

    def append(self, words: np.ndarray) -> None:
        self.words = np.concatenate((self.words, words))
        names = _pair(words.astype(np.uint64), np.uint64(1) + words.astype(np.uint64))
        for k in range(64):
            if k == len(self.levels):
                self.levels.append(Level(k))
            names = self.levels[k].append(names)
            if not len(names):
                return

    def _reach(self, at: int, period: int, step: int) -> int:
        """How many words from ``at`` on, in the direction of ``step``, equal those a period before them."""
        found, size = 0, 64
        while True:
            a = at + found if step > 0 else at - found - size + 1
            a, b = max(a, period), min(a + size, len(self.words))
            if a >= b:
                return found
            same = (self.words[a:b] == self.words[a - period : b - period])[::step]
            if not same.all():
                return found + int(same.argmin())
            found, size = found + b - a, 2 * size

    def runs(self, least_repeats: int = LEAST_REPEATS, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
        """``(start, length, period)`` of every run so far, by start and period."""
        found: dict[tuple[int, int], int] = {}
        for level in self.levels:
            for first, last, period in level.squares:
                start = first - self._reach(first + period - 1, period, -1)
                end = last + period + self._reach(last + period, period, 1)
                if end - start >= max(least_words, least_repeats * period):
                    # The same stretch under a multiple of its period comes later and does not count.
                    found.setdefault((start, end), period)
        return sorted((start, end - start, period) for (start, end), period in found.items())


def numbered(words: list[bytes]) -> np.ndarray:
    numbers: dict[bytes, int] = {}
    return np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)


def find_runs(words: list[bytes], least_repeats: int = LEAST_REPEATS, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of a text's words."""
    numbers = numbered(words)
    finder = RunFinder()
    for i in range(0, len(numbers), APPENDED):
        finder.append(numbers[i : i + APPENDED])
    return finder.runs(least_repeats, least_words)


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that follow the first period of a run."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, least_repeats: int = LEAST_REPEATS, least_words: int = LEAST_WORDS) -> DataFrame:
    """Per row of ``doc_id, text``: ``doc_id, n_words, runs, text``, the last without the repeats.

    Words are what ASCII white space separates.  ``runs`` lists start, length and
    period of every longest stretch that keeps its smallest period and holds it at
    least ``least_repeats`` times in at least ``least_words`` words.  Runs may overlap.

    Null texts count as empty, without words or runs.  A repeated row is
    treated like any other, an empty table gives an empty result, and other columns
    are not read.  A text is one task's work and takes memory in proportion to its length.
    """
    if least_repeats < LEAST_REPEATS:
        raise ValueError(f"runs hold their period at least {LEAST_REPEATS} times, not {least_repeats}")
    kinds = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, texts = [], [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                runs = find_runs(words, least_repeats, least_words) if len(words) >= max(least_words, least_repeats) else []
                sizes.append(len(words))
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                texts.append(collapsed(words, runs))
            columns = [pa.array(sizes, pa.int64()), pa.array(found, kinds), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_words", "runs", "text"])

    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    made = read.mapInArrow(run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text binary")
    return made.withColumn("text", F.col("text").cast("string"))
