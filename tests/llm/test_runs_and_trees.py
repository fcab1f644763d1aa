"""Periodic runs, shared beginnings of conversations and toxicity, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from dimflow.llm import toxicity
from dimflow.llm.conversation_tree import WIDTH, prefix_tree
from dimflow.llm.word_runs import RunFinder, collapse_runs, find_runs


def brute_runs(words: list, repeats: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """Every longest stretch per period, shortest period first; a stretch keeps its first period."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // repeats + 1):
        i = q
        while i < len(words):
            start = i - q
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - start >= max(least, repeats * q):
                found.setdefault((start, i), q)
            i += 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


@pytest.mark.parametrize("seed", range(8))
def test_runs_match_a_full_comparison_however_words_arrive(seed):
    r = random.Random(seed)
    for _ in range(150):
        letters = r.choice([1, 2, 3, 6])
        words = [r.randrange(letters) for _ in range(r.randint(0, 90))]
        for _ in range(r.randint(0, 3)):
            part, at = [r.randrange(letters) for _ in range(r.randint(1, 11))], r.randint(0, len(words))
            words[at:at] = (part * 12)[: r.randint(1, 12 * len(part))]
        finder, at = RunFinder(), 0
        while at < len(words):
            step = r.choice([1, 2, 9, 200])
            finder.append(np.array(words[at : at + step], np.int64))
            at += step
        assert finder.runs() == brute_runs(words)


def test_runs_of_a_very_long_repetition():
    assert find_runs([b"a", b"b", b"a"] * 60_000) == [(0, 180_000, 3)]


def test_texts_lose_all_but_one_period(spark):
    song = "la " * 9 + "di da " * 4 + "end"
    rows = [(1, song), (2, None), (3, ""), (4, " \n "), (5, "a a a a a"), (1, song), (None, "x\ty\n" * 5), (6, "naïve word " * 6)]
    docs = spark.createDataFrame([(i, t, 1, "z") for i, t in rows], "doc_id long, text string, runs int, key string")
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert by_id[1].text == "la di da end" and [tuple(r) for r in by_id[1].runs] == [(0, 9, 1), (9, 8, 2)]
    assert (by_id[2].n_words, by_id[2].text, by_id[4].text) == (0, "", "")
    assert by_id[5].text == "a a a a a" and by_id[None].text == "x y" and by_id[6].text == "naïve word"
    assert collapse_runs(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        collapse_runs(docs, least_repeats=3)


def brute_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
        ends[tuple(turns)].append(c)
    out = []
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        out.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children), len(leaves), saved, digest))
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_tree_matches_a_walk_over_all_beginnings(spark, seed):
    r = random.Random(seed)
    conversations = {c: [(r.choice("ua"), "xy"[: r.choice([1, 1, 2])]) for _ in range(r.choice([0, 1, 2, 3, WIDTH, WIDTH + 1, 3 * WIDTH]))] for c in r.sample(range(500), 60)}
    longest = max(conversations.values(), key=len)
    conversations |= {c: longest[: r.randint(WIDTH - 1, len(longest))] for c in range(600, 610)}
    rows = [(c, t, role, text, 7) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    got = prefix_tree(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert sorted(map(tuple, got.collect())) == brute_tree(conversations)


def test_tree_of_odd_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(2, None, "u", "hi"), (2, 1, None, None), (1, 0, "u", "hi"), (1, 3, "", ""), (None, 0, "u", "lost"), (3, 5, "u", "b"), (3, 5, "u", "b")]
    got = sorted(map(tuple, prefix_tree(spark.createDataFrame(rows, schema)).collect()))
    assert got == brute_tree({1: [("u", "hi"), ("", "")], 2: [("u", "hi"), ("", "")], 3: [("u", "b"), ("u", "b")]})
    assert prefix_tree(spark.createDataFrame([], schema)).collect() == []


def toxic_texts(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Invented words; a third of the texts also hold made-up insults, and one insult's beginning is also harmless."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdefghij", k=r.randint(2, 7)))
    insults = ["zonkhead", "blorfer", "snivvik", "grumblort"]
    rows = []
    for i in range(n):
        words, toxic = [word() for _ in range(60)], i % 3 == 0
        if toxic:
            for insult in r.sample(insults, r.randint(1, 3)):
                words[r.randrange(60)] = insult
        elif r.random() < 0.1:
            words[r.randrange(60)] = "zonkley"
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxicity_on_held_out_texts(spark):
    schema = "doc_id long, text string, label int"
    model = toxicity.train(spark.createDataFrame(toxic_texts(600, 1), schema))
    unseen = toxic_texts(300, 2)
    scores = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(unseen, schema), model).collect()}
    assert sum((scores[i] >= 0.7) == bool(label) for i, _, label in unseen) >= 0.97 * len(unseen)
    odd = spark.createDataFrame([(1, None, 3.0), (2, "", 3.0), (3, "ZONKHEAD blorfer " * 3000, 3.0), (3, "ZONKHEAD blorfer " * 3000, 3.0), (None, "123 !!", 3.0)], "doc_id long, text string, score double")
    got = sorted((r.doc_id or 0, r.score) for r in toxicity.score(odd, model).collect())
    assert len(got) == 5 and all(0 <= s <= 1 for _, s in got) and got[0][1] == got[1][1] == got[2][1] < 0.5 < 0.7 < got[3][1] == got[4][1]
    assert toxicity.score(odd.limit(0), model).collect() == []


def test_toxicity_without_lessons(spark):
    schema = "doc_id long, text string, label int"
    for rows, expected in (([], 0.5), ([(1, "a", None)], 0.5), ([(i, "a", 0) for i in range(8)], 0.1)):
        model = toxicity.train(spark.createDataFrame(rows, schema))
        assert toxicity.score(spark.createDataFrame([(1, "a", 0)], schema), model).first().score == pytest.approx(expected)


def test_dependent_voters_do_not_count_twice():
    r = np.random.default_rng(3)
    toxic = r.random(4000) < 0.3
    one = np.where(toxic, r.random(4000) < 0.6, r.random(4000) < 0.2)
    votes = np.column_stack((one, one, one, np.where(toxic, r.random(4000) < 0.7, r.random(4000) < 0.1)))
    found = toxicity.LabelModel(votes, toxic.astype(float)).posterior()
    for pattern in ((1, 1, 1, 0), (0, 0, 0, 1), (1, 1, 1, 1)):
        alike = (votes == np.array(pattern, bool)).all(axis=1)
        assert found[alike][0] == pytest.approx(toxic[alike].mean(), abs=0.05)
