"""Judge URLs by rules, and by a word model where no rule fits.

Host names join words without a space (``cheappills``).  A unigram Viterbi split
finds the most likely words, with word counts taken from all URLs.  A multinomial
naive Bayes model over the words of host and path then says whether a URL looks
like those that contain a word of a block list; it has learnt from all URLs
which other words go with them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.session import stage

#: Words whose presence in a URL marks it as unwanted when the model learns.
SEED_WORDS = (
    "adult", "ads", "adserver", "bet", "bets", "betting", "casino", "doubleclick", "gambling", "loan", "malware",
    "phishing", "pills", "poker", "porn", "sex", "slots", "spam", "track", "tracker", "tracking", "viagra", "warez", "xxx",
)
#: The splitter knows the most frequent words, up to so many; the word model has no such bound.
MODEL_WORDS = 200_000
#: What each letter of an unknown word costs, as a negative log probability.
UNKNOWN_LETTER = 2.3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits, or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


class Splitter:
    """Most likely split of a run of letters into words, by word counts."""

    def __init__(self, counts: dict[str, int]) -> None:
        total = sum(counts.values()) or 1
        self.cost = {w: math.log(total / n) for w, n in counts.items() if n > 0}
        self.lengths = sorted({len(w) for w in self.cost}, reverse=True)
        self.unknown = math.log(total) + 1.0
        self.split = lru_cache(maxsize=100_000)(self._split)

    def _split(self, letters: str) -> tuple[str, ...]:
        """An unknown word costs more per letter than any known one, so it stays whole only if no words fit inside."""
        best, back = [0.0], [0]
        unknown_from = 0  # where an unknown word that ends here, or later, had best begin
        for end in range(1, len(letters) + 1):
            cost, start = best[unknown_from] + self.unknown + UNKNOWN_LETTER * (end - unknown_from), unknown_from
            for length in self.lengths:
                if length <= end:
                    known = best[end - length] + self.cost.get(letters[end - length : end], math.inf)
                    if known < cost:
                        cost, start = known, end - length
            best.append(cost)
            back.append(start)
            if cost - UNKNOWN_LETTER * end < best[unknown_from] - UNKNOWN_LETTER * unknown_from:
                unknown_from = end
        words, end = [], len(letters)
        while end:
            words.append(letters[back[end] : end])
            end = back[end]
        return tuple(reversed(words))


_LETTERS = re.compile(r"[^\W\d_]+")


def url_words(host: str, path: str, splitter: Splitter) -> list[str]:
    """Words of the host, split, then those of the path marked with a leading slash."""
    found = [w for run in _LETTERS.findall(host) for w in splitter.split(run)]
    return found + ["/" + w for run in _LETTERS.findall(path.lower()) for w in splitter.split(run)]


def word_counts(urls: DataFrame, min_count: int = 2) -> dict[str, int]:
    """Counts of letter runs over all hosts and paths, of the ``MODEL_WORDS`` most frequent."""
    runs = F.explode(F.split(F.lower(F.concat_ws("/", "host", "path")), r"[^\p{L}]+"))
    counts = urls.select(runs.alias("word")).where("word <> ''").groupBy("word").agg(F.count("*").alias("n"))
    top = counts.where(F.col("n") >= min_count).orderBy(F.desc("n"), "word").limit(MODEL_WORDS)
    return {r["word"]: r["n"] for r in top.collect()}


def with_words(urls: DataFrame, seed_words: tuple[str, ...]) -> DataFrame:
    """``page_id, host, path`` with the distinct ``words`` of each row; ``bad`` where a seed word is among them."""
    counts = word_counts(urls)
    for w in seed_words:
        counts.setdefault(w, 1)
    bad_words = frozenset(seed_words)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(counts)
        for batch in batches:
            words = [sorted(set(url_words(h, p, splitter))) for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            bad = [any(w.lstrip("/") in bad_words for w in found) for found in words]
            columns = [*batch.columns, pa.array(words, pa.list_(pa.string())), pa.array(bad, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "host", "path", "words", "bad"])

    return urls.mapInArrow(run, "page_id long, host string, path string, words array<string>, bad boolean")


def learn(urls: DataFrame, seed_words: tuple[str, ...] = SEED_WORDS) -> tuple[DataFrame, float]:
    """``word, odds`` with the log odds of every word, and the prior log odds, from all rows of ``words, bad``.

    A seed word on its own would only repeat the list, so the model counts every
    word of the URLs that hold one.  Tables without such URLs give odds that
    block nothing but the seed words.
    """
    seeds = urls.sparkSession.createDataFrame([(w, True) for w in seed_words], "word string, bad boolean")
    seen = urls.select(F.explode("words").alias("word"), "bad").unionByName(seeds)
    is_bad, is_good = F.count_if(F.col("bad")), F.count_if(~F.col("bad"))
    counts, _ = stage(seen.groupBy("word").agg(is_bad.alias("n_bad"), is_good.alias("n_good")), "url-word-counts")
    kinds, all_bad, all_good = counts.agg(F.count("*"), F.sum("n_bad"), F.sum("n_good")).first()
    share = lambda n, total: F.log((F.col(n) + 1) / F.lit(float((total or 0) + (kinds or 1))))
    bad, good = urls.agg(is_bad, is_good).first()
    return counts.select("word", (share("n_bad", all_bad) - share("n_good", all_good)).alias("odds")), math.log((bad + 1) / (good + 1))


def judge(pages: DataFrame, rules: dict[str, str], seed_words: tuple[str, ...] = SEED_WORDS) -> DataFrame:
    """Per row of ``page_id, url``: ``page_id, host, path, rule, verdict, score``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest that fits
    decides.  Otherwise the word model does: ``score`` is its probability that
    the URL is unwanted, and 0.5 or more blocks.  Null URLs and URLs without
    ``://`` have an empty host and path, and are allowed.  Repeated rows get
    repeated results; an empty table gives an empty one.
    """
    urls = pages.select(F.col("page_id").cast("long"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    words, _ = stage(with_words(urls, seed_words).withColumn("row", F.monotonically_increasing_id()), "url-words")
    odds, prior = learn(words, seed_words)
    sums = words.select("row", F.explode("words").alias("word")).join(odds, "word").groupBy("row").agg(F.sum("odds").alias("odds"))
    x = F.greatest(F.lit(-60.0), F.least(F.lit(60.0), F.col("odds") + F.lit(prior)))
    score = F.when(F.col("odds").isNull(), 0.0).otherwise(1.0 / (1.0 + F.exp(-x)))  # null: a URL without words
    scored = words.join(sums, "row", "left").withColumn("score", score)
    scored = scored.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(said)).otherwise(verdict)
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
