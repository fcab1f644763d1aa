"""Pack tokenised examples into fixed-size training sequences.

Each example is a vector of demands: tokens, one segment, and tokens that bear
loss (everything after the prompt).  A sequence has a limit on each.  It is
filled one example at a time: among the examples that fit, the one whose demand
vector has the largest dot product with the room that is left goes in, so that
examples that are short on one resource and rich in another end up together.
When none fits, one is cut to fill the gap.

Every task tokenises and packs its own rows in groups of bounded size, so token
ids never leave the task and nothing is shuffled.
"""

from __future__ import annotations

import gc
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, loss_tokens long"
)
CACHED_WORDS = 1_200_000
GROUP_TOKENS = 2_000_000
GROUP_EXAMPLES = 4_000


class Limits(NamedTuple):
    """What one sequence may hold; ``tokens`` is a power of two."""

    tokens: int = 4096
    segments: int = 1024
    loss_tokens: int = 4096


class Piece(NamedTuple):
    """Part of an example: token ids ``start`` to ``end`` of example ``at`` in its group."""

    at: int
    start: int
    end: int


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit integers.

    For a tokenizer whose tokens never span white space, a text's ids are those
    of its words, one after the other.  Words repeat, so each is encoded once
    and then looked up.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.words: dict[str, bytes] = {"": b""}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        self.mark = self.special[-1] if self.special else None
        self.mark_id = self.tokenizer.token_to_id(self.mark) if self.mark else -1

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: list[str]) -> None:
        """Encode many words in one go, told apart by a special token between them."""
        runs = [words[i : i + 256] for i in range(0, len(words), 256)]
        glue = f" {self.mark} "
        for run, e in zip(runs, self.tokenizer.encode_batch_fast([glue.join(r) for r in runs], add_special_tokens=False)):
            ids = np.array(e.ids, "<u4")
            ends = np.append(np.flatnonzero(ids == self.mark_id), len(ids)).tolist()
            raw, start = ids.tobytes(), 0
            for word, end in zip(run, ends, strict=True):
                self.words[word] = raw[4 * start : 4 * end]
                start = end + 1

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.mark is None:
            return self._whole(texts)
        if len(self.words) > CACHED_WORDS:
            self.words = {"": b""}
        # Texts that spell out a special token are encoded as a whole.
        odd = [any(s in t for s in self.special) for t in texts]
        split = [[] if o else t.replace("\n", " ").split(" ") for t, o in zip(texts, odd)]
        new = set().union(*split).difference(self.words)
        if new:
            self._learn(list(new))
        get = self.words.__getitem__
        return [self._whole([t])[0] if o else b"".join(map(get, s)) for t, s, o in zip(texts, split, odd)]


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(tokenizer_json)
    return _ENCODERS[key]


def _loss(start: int, end: int, prompt: int) -> int:
    return max(0, end - max(start, prompt))


def _cut(piece: Piece, prompt: int, tokens: int, loss: int) -> int:
    """The furthest end at which ``piece`` still fits the room for tokens and loss tokens."""
    return min(piece.end, piece.start + tokens, max(piece.start, prompt) + loss)


def place(
    pieces: list[Piece], prompts: list[int], limits: Limits, last: bool
) -> tuple[list[list[Piece]], list[Piece]]:
    """Fill sequences from ``pieces``; returns them and the pieces left for the next group.

    ``prompts[at]`` is the number of leading tokens of an example that bear no
    loss.  A sequence that cannot be filled is cut back to a power of two, which
    needs no padding; if it is only short because the group has run out, its
    pieces are left over instead, unless the group is the ``last``.
    """
    done: list[list[Piece]] = []
    pool: list[Piece] = []
    for p in pieces:  # parts that fill a sequence by themselves
        while p.end - p.start >= limits.tokens and _cut(p, prompts[p.at], limits.tokens, limits.loss_tokens) == p.start + limits.tokens:
            done.append([Piece(p.at, p.start, p.start + limits.tokens)])
            p = Piece(p.at, p.start + limits.tokens, p.end)
        if p.end > p.start:
            pool.append(p)
    capacity = np.array(limits, float)
    while pool:
        need = np.array([(p.end - p.start, 1, _loss(p.start, p.end, prompts[p.at])) for p in pool], float) / capacity
        weight = need.mean(axis=0)
        free = np.ones(len(pool), bool)
        back: list[Piece] = []
        while free.any() and not back:
            room, chosen = np.ones(3), []
            while True:
                fits = free & (need <= room + 1e-9).all(axis=1)
                if not fits.any():
                    break
                best = int(np.argmax(np.where(fits, need @ (weight * room), -1.0)))
                free[best] = False
                room = room - need[best]
                chosen.append(pool[best])
            total = sum(p.end - p.start for p in chosen)
            out_of_pieces = not free.any()
            if total < limits.tokens and not out_of_pieces and len(chosen) < limits.segments:
                best = int(np.argmax(np.where(free, need[:, 0], -1.0)))
                p = pool[best]
                spent = sum(_loss(q.start, q.end, prompts[q.at]) for q in chosen)
                end = _cut(p, prompts[p.at], limits.tokens - total, limits.loss_tokens - spent)
                if end > p.start:
                    free[best] = False
                    chosen.append(Piece(p.at, p.start, end))
                    total += end - p.start
                    if end < p.end:
                        back.append(Piece(p.at, end, p.end))
            if total < limits.tokens:
                if out_of_pieces and not last:
                    return done, chosen
                keep = 1 << (total.bit_length() - 1)
                while total > keep:
                    p = chosen.pop()
                    start = max(p.start, p.end - (total - keep))
                    back.append(Piece(p.at, start, p.end))
                    total -= p.end - start
                    if start > p.start:
                        chosen.append(Piece(p.at, p.start, start))
            done.append(chosen)
            if back and free.any():  # the cut-off rest takes the place of the piece it came from
                spot = [i for i, p in enumerate(pool) if not free[i]][: len(back)]
                for i, p in zip(spot, back):
                    pool[i], free[i] = p, True
                    need[i] = np.array((p.end - p.start, 1, _loss(p.start, p.end, prompts[p.at]))) / capacity
                back = back[len(spot) :]
        pool = [p for i, p in enumerate(pool) if free[i]] + back
    return done, []


def _pack_rows(batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int, limits: Limits) -> Iterator[pa.RecordBatch]:
    enc = encoder(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()
    names = [f.split()[0] for f in PIECES.split(", ")]
    sequence = TaskContext.get().partitionId() << 36
    examples: list[tuple[int, bytes, int]] = []  # id, token ids, prompt tokens
    left: list[Piece] = []
    fresh = waiting = 0

    def flush(last: bool) -> pa.RecordBatch:
        nonlocal examples, left, fresh, waiting, sequence
        pieces = left + [Piece(i, 0, len(examples[i][1]) // 4) for i in range(fresh, len(examples))]
        done, rest = place(pieces, [e[2] for e in examples], limits, last)
        out = []
        for members in done:
            offset = 0
            for at, a, b in members:
                doc_id, ids, prompt = examples[at]
                out.append((doc_id, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), len(ids) // 4, sequence, offset, _loss(a, b, prompt)))
                offset += b - a
            sequence += 1
        held = sorted({p.at for p in rest})
        examples, left = [examples[i] for i in held], [Piece(held.index(p.at), p.start, p.end) for p in rest]
        fresh, waiting = len(examples), 0
        columns = zip(*out) if out else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    gc.disable()  # millions of small strings make full collections slow, and none of them form cycles
    try:
        for batch in batches:
            ids, texts, prompts = (batch.column(k) for k in range(3))
            for i in range(0, len(ids), 1000):
                text = enc.encode([t or "" for t in texts.slice(i, 1000).to_pylist()])
                prompt = enc.encode([t or "" for t in prompts.slice(i, 1000).to_pylist()])
                for doc_id, t, p in zip(ids.slice(i, 1000).to_pylist(), text, prompt):
                    examples.append((doc_id, p + t + end, len(p) // 4))
                    waiting += (len(p) + len(t)) // 4
                    if waiting >= GROUP_TOKENS or len(examples) - fresh >= GROUP_EXAMPLES:
                        yield flush(False)
        yield flush(True)
    finally:
        gc.enable()


def pack(
    examples: DataFrame, tokenizer_json: str, end_id: int = 2, limits: Limits = Limits(), prompt: str | None = None
) -> DataFrame:
    """Pieces of all examples, each with its sequence and its place in it.

    ``examples`` has ``doc_id`` and ``text``; ``prompt`` may name a column whose
    tokens come first and bear no loss.  ``tokenizer_json`` is the content of a
    ``tokenizers`` file whose tokens do not span white space.  Every example
    ends with ``end_id``.  Columns of the result: ``doc_id, start, length,
    ids_crc32`` (of the piece's ids as little-endian 32-bit integers),
    ``doc_tokens, sequence_id, offset, loss_tokens``.

    Every token lies in exactly one piece.  Sequences hold ``limits.tokens``
    tokens or, where a task runs out of rows or another limit binds, a smaller
    power of two, so none needs padding.  Null texts count as empty and still
    carry their end token; rows that repeat an id are packed one by one; a null
    id stays null.  Other columns are not read.
    """
    if limits.tokens & (limits.tokens - 1) or min(limits) < 1:
        raise ValueError("limits must be positive, and that on tokens a power of two")
    rows = examples.select(
        "doc_id", F.col("text").cast("string"), (F.col(prompt) if prompt else F.lit(None)).cast("string").alias("prompt")
    )
    return rows.mapInArrow(lambda batches: _pack_rows(batches, tokenizer_json, end_id, limits), PIECES)
