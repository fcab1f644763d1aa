"""Score toxicity with a linear classifier that many weak voters have taught.

A voter is a word, or the beginning of words, that a text must contain a given
number of times; otherwise the voter abstains.  Voters are weak: some also speak up
in harmless texts, and many say the same thing twice.  A generative model of how votes
arise therefore estimates how often each voter speaks up in toxic and in other
texts, and which voters depend on each other.  Its posterior probabilities, not
the given labels, are what the classifier learns from.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.quality import sample

#: Letters of the beginnings that may become voters; a whole word is marked with a full stop.
BEGINNINGS = (4, 5)
#: A voter asks for one of these numbers of matching words.
TIMES = (1, 2, 3)
VOTERS = 300
LEAST_TEXTS = 3
#: A voter speaks up in so many times as large a share of toxic texts as of others.
LEAST_LIFT = 4
PASSES = 2
_WORD = re.compile(r"[^\W\d_]+")


def terms(word: str) -> list[str]:
    """What a word can match: itself, and its beginnings."""
    return [word + ".", *[word[:k] for k in BEGINNINGS if len(word) >= k]]


def term_counts(text: str | None) -> Counter[str]:
    """How many words of a text match each term."""
    found: Counter[str] = Counter()
    for word, n in Counter(_WORD.findall((text or "").lower())).items():
        for t in terms(word):
            found[t] += n
    return found


@dataclass
class VoteClassifier:
    """A weight per voter, each a term and the number of times that it must occur."""

    voters: list[tuple[str, int]]
    weights: np.ndarray
    base: float
    _index: dict[str, list[int]] = field(default_factory=dict)
    _seen: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def votes(self, text: str | None) -> list[int]:
        """The numbers of the voters that speak up."""
        if not self._index:
            for i, (term, _) in enumerate(self.voters):
                self._index.setdefault(term, []).append(i)
        counts: dict[str, int] = {}
        for word in _WORD.findall((text or "").lower()):
            known = self._seen.get(word)
            if known is None:
                if len(self._seen) > 200_000:  # bounds memory only
                    self._seen.clear()
                known = self._seen[word] = tuple(t for t in terms(word) if t in self._index)
            for t in known:
                counts[t] = counts.get(t, 0) + 1
        return [i for t, n in counts.items() for i in self._index[t] if n >= self.voters[i][1]]

    def score(self, text: str | None) -> float:
        total = self.base + float(self.weights[self.votes(text)].sum())
        return float(1.0 / (1.0 + np.exp(-np.clip(total, -30, 30))))


def choose_voters(labelled: DataFrame, most: int = VOTERS) -> list[tuple[str, int]]:
    """The terms and counts that tell toxic texts best from others, by the likelihood of their share in both.

    ``labelled`` has ``text, label``.  Texts are counted where they lie; terms meet already counted.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[int]] = {}
        texts = [0, 0]
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                texts[label] += 1
                for term, n in term_counts(text.as_py()).items():
                    row = found.setdefault(term, [0] * 2 * len(TIMES))
                    for k, least in enumerate(TIMES):
                        if n >= least:
                            row[2 * k + label] += 1
        if sum(texts):
            found[""] = [*texts, *[0] * (2 * len(TIMES) - 2)]
            columns = [pa.array(list(found)), *[pa.array(c, pa.int64()) for c in zip(*found.values())]]
            yield pa.RecordBatch.from_arrays(columns, names=["term", *counts])

    counts = [f"{kind}_{least}" for least in TIMES for kind in ("other", "toxic")]
    schema = "term string, " + ", ".join(f"{c} long" for c in counts)
    read = labelled.select(F.col("text").cast("string"), (F.col("label") > 0).cast("int").alias("label"))
    known = read.mapInArrow(run, schema).groupBy("term").agg(*[F.sum(c).alias(c) for c in counts])
    known = known.where(f"term = '' OR toxic_1 >= {LEAST_TEXTS}")
    other, toxic = known.where("term = ''").select("other_1", "toxic_1").first() or (0, 0)
    if not other or not toxic:
        return []
    each = F.explode(F.array(*[F.struct(F.lit(t).alias("times"), F.col(f"other_{t}").alias("other"), F.col(f"toxic_{t}").alias("toxic")) for t in TIMES]))
    share = lambda c, n: (F.col(c) + 0.5) / (n + 1.0)
    gain = F.col("toxic") * F.ln(share("toxic", toxic) / share("other", other)) + (toxic - F.col("toxic")) * F.ln((1 - share("toxic", toxic)) / (1 - share("other", other)))
    best = known.where("term <> ''").select("term", each.alias("v")).select("term", "v.*").where(f"toxic >= {LEAST_TEXTS}")
    best = best.where(share("toxic", toxic) > LEAST_LIFT * share("other", other)).orderBy(gain.desc(), "term", "times").limit(most)
    return [(r["term"], r["times"]) for r in best.collect()]


class LabelModel:
    """How votes arise: each voter depends on whether the text is toxic and on one other voter.

    Who depends on whom is the tree that explains most of the dependence between
    votes within toxic and within other texts.
    """

    def __init__(self, votes: np.ndarray, toxic: np.ndarray):
        self.votes = votes.astype(np.float32)
        self.parent = self._tree(toxic)
        self.fit(toxic)

    def _tree(self, toxic: np.ndarray) -> np.ndarray:
        n = self.votes.shape[1]
        dependence = np.zeros((n, n))
        for weight in (toxic, 1 - toxic):
            total = weight.sum() + 1.0
            both = (self.votes * weight[:, None].astype(np.float32)).T @ self.votes / total
            one = np.diag(both)
            for a, b, together in (
                (one[:, None], one[None, :], both), (one[:, None], 1 - one[None, :], one[:, None] - both),
                (1 - one[:, None], one[None, :], one[None, :] - both), (1 - one[:, None], 1 - one[None, :], 1 - one[:, None] - one[None, :] + both),
            ):
                together = np.maximum(together, 1e-9)
                dependence += total * together * np.log(together / np.maximum(a * b, 1e-9))
        parent = np.zeros(n, np.int64)
        gain, left = dependence[0].copy(), np.arange(n) > 0
        while left.any():
            k = int(np.where(left, gain, -np.inf).argmax())
            left[k] = False
            closer = left & (dependence[k] > gain)
            gain[closer], parent[closer] = dependence[k][closer], k
        return parent

    def fit(self, toxic: np.ndarray) -> None:
        """Estimate how often each voter speaks up, given the probability that each text is toxic."""
        self.share = (toxic.sum() + 1.0) / (len(toxic) + 2.0)
        above = self.votes[:, self.parent]
        above[:, 0] = 0.0  # the tree's root depends on no other voter
        self.rates = []
        for weight in (1 - toxic, toxic):
            w = weight.astype(np.float32)
            alone = (w @ self.votes + 0.1) / (w.sum() + 1.0)
            after = w @ above
            met = w @ (above * self.votes)
            spoke = (met + alone) / (after + 1.0)
            silent = (w @ self.votes - met + alone) / (w.sum() - after + 1.0)
            self.rates.append((np.clip(spoke, 1e-4, 1 - 1e-4), np.clip(silent, 1e-4, 1 - 1e-4)))

    def posterior(self) -> np.ndarray:
        """Probability that each text is toxic, from its votes alone."""
        above = self.votes[:, self.parent]
        above[:, 0] = 0.0
        total = np.full(len(self.votes), np.log(self.share / (1 - self.share)))
        for sign, (spoke, silent) in zip((-1, 1), self.rates):
            rate = np.where(above > 0, spoke, silent)
            total += sign * np.where(self.votes > 0, np.log(rate), np.log1p(-rate)).sum(axis=1)
        return 1.0 / (1.0 + np.exp(-np.clip(total, -30, 30)))


def fit_linear(votes: np.ndarray, target: np.ndarray, ridge: float = 0.1, steps: int = 12) -> tuple[np.ndarray, float]:
    """Weights and base of a logistic regression on probabilities, by Newton's method."""
    x = np.column_stack((votes.astype(np.float64), np.ones(len(votes))))
    w = np.zeros(x.shape[1])
    penalty = np.append(np.full(votes.shape[1], ridge), 1e-3)
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        w += np.linalg.solve(hessian, x.T @ (target - p) - penalty * w)
    return w[:-1], float(w[-1])


def train(labelled: DataFrame) -> VoteClassifier:
    """Choose voters, model their votes, and fit the classifier to what the model concludes.

    ``labelled`` has ``doc_id, text, label`` (0 or 1).  Of more rows than
    :data:`~dimflow.llm.quality.TRAINING_ROWS`, about as many are used.  Labels choose the
    voters and give the model its first guess.  Null labels teach nothing; without
    rows of both labels, every text scores the share of label 1 (0.5 without any).
    """
    rows = sample(labelled).select("doc_id", "text", "label")
    voters = choose_voters(rows)
    classifier = VoteClassifier(voters, np.zeros(len(voters)), 0.0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [classifier.votes(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32())), batch.column(2)], names=["doc_id", "votes", "label"])

    read = rows.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), (F.col("label") > 0).cast("double").alias("label"))
    known = sorted(read.mapInArrow(run, "doc_id long, votes array<int>, label double").collect(), key=lambda r: (r["doc_id"] or 0, sorted(r["votes"]), r["label"]))
    toxic = np.array([r["label"] for r in known])
    if not voters:
        share = (toxic.sum() + 1.0) / (len(toxic) + 2.0)
        return VoteClassifier([], np.zeros(0), float(np.log(share / (1 - share))))
    votes = np.zeros((len(known), len(voters)), np.uint8)
    for i, r in enumerate(known):
        votes[i, r["votes"]] = 1
    model = LabelModel(votes, toxic)
    for _ in range(PASSES):
        model.fit(model.posterior())
    return VoteClassifier(voters, *fit_linear(votes, model.posterior()))


def score(docs: DataFrame, classifier: VoteClassifier) -> DataFrame:
    """``doc_id, score`` per row of ``doc_id, text``: the probability, 0 to 1, that the text is toxic.

    Null texts count as empty; no voter speaks up in them.  Repeated rows get
    equal scores, an empty table gives an empty result, and other columns are not read.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([classifier.score(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
