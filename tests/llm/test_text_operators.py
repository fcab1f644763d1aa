"""Packing, fingerprints, mixing, quality and language, on small rows built here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimflow.llm import edit_fingerprint, jobs, language, mixing, packing, quality

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, letters: str = "aeioubcdfglmnprst") -> str:
    """Invented words, made up for the test."""
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and long texts, ties, a repeated row, and columns whose names clash with results."""
    long = prose(1, 6000)
    rows = [(1, prose(2, 300)), (2, None), (3, ""), (4, long), (5, "one"), (6, prose(2, 300)), (7, " \n\t "), (7, " \n\t "), (8, "!!! 123"),
            (9, "naïve <|endoftext|> Łódź 数字 it's")]
    return spark.createDataFrame([(i, t, None if i == 3 else "en", "s" if i % 2 else None, 0, 5, "x") for i, t in rows],
                                 DOCS + ", score long, key string")


def token_ids(text: str | None) -> np.ndarray:
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return np.array([*t.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def test_pieces_hold_every_token_once_and_fill_sequences(spark, odd_docs):
    rows = packing.pack(odd_docs, jobs.tokenizer_json()).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for r in odd_docs.collect():
        if r.doc_id == 7:  # the repeated row
            assert sum(p.length for p in by_doc[7]) == 2
            continue
        ids, at = token_ids(r.text), 0
        for p in sorted(by_doc[r.doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            at += p.length
            assert p.ids_crc32 == zlib.crc32(ids[p.start : at].tobytes())
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 4096 and at & (at - 1) == 0


@pytest.mark.parametrize("seed", range(6))
def test_placing_respects_all_limits_and_loses_nothing(seed):
    r = random.Random(seed)
    limits = packing.Limits(256, r.choice([2, 5, 50]), r.choice([64, 256]))
    sizes = [r.choice([1, 3, 40, 200, 256, 700]) for _ in range(60)]
    prompts = [r.randint(0, n) for n in sizes]
    done, left = packing.place([packing.Piece(i, 0, n) for i, n in enumerate(sizes)], prompts, limits, last=True)
    assert not left
    seen = defaultdict(list)
    for members in done:
        assert len(members) <= limits.segments
        assert sum(max(0, p.end - max(p.start, prompts[p.at])) for p in members) <= limits.loss_tokens
        total = sum(p.end - p.start for p in members)
        assert 0 < total <= limits.tokens and total & (total - 1) == 0
        for p in members:
            seen[p.at].extend(range(p.start, p.end))
    assert all(sorted(seen[i]) == list(range(n)) for i, n in enumerate(sizes))


def test_prompt_tokens_bear_no_loss(spark):
    rows = spark.createDataFrame([(1, "the answer", "a question"), (2, "more", None)], "doc_id long, text string, asked string")
    found = {r.doc_id: r for r in packing.pack(rows, jobs.tokenizer_json(), prompt="asked").groupBy("doc_id").agg(
        F.sum("length").alias("n"), F.sum("loss_tokens").alias("loss")).collect()}
    assert found[1].n - found[1].loss == len(token_ids("a question")) - 1
    assert found[2].n == found[2].loss


def test_edited_copies_are_nearer_than_neighbours(spark, odd_docs):
    texts = {i: prose(100 + i, 40 + 10 * i) for i in range(40)}
    docs = spark.createDataFrame([(3 * i, t) for i, t in texts.items()], "doc_id long, text string").repartition(5)
    rows = {r.doc_id: r for r in edit_fingerprint.edit_sensitivity(docs).collect()}
    assert len(rows) == 40
    for i, t in texts.items():
        half = len(t) // 2
        edited = t[: len(t) - half] + texts[(i + 1) % 40][:half]
        r = rows[3 * i]
        assert (r.n_chars, r.edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_next <= r.near_edited < 0.6
    assert np.mean([r.near_edited for r in rows.values()]) > 0.05
    odd = edit_fingerprint.edit_sensitivity(odd_docs).collect()
    prints = defaultdict(set)
    for r in odd:
        prints[r.doc_id].add(r.fingerprint)
    assert len(odd) == 10 and prints[1] == prints[6] and prints[2] == prints[3] and prints[1] != prints[4]


def test_order_matters_to_fingerprints(spark):
    a, b = prose(7, 200), prose(8, 200)
    rows = spark.createDataFrame([(1, f"{a} {b}"), (2, f"{b} {a}"), (3, f"{a} {b} end")], "k long, text string")
    p = {r.k: r.fingerprint for r in edit_fingerprint.fingerprints(rows, ["k"]).collect()}
    alike = lambda x, y: len(set(p[x]) & set(p[y])) / edit_fingerprint.BINS
    assert alike(1, 3) > 0.9 and 0.2 < alike(1, 2) < 0.8


def water_fill(sizes: dict, weights=(3, 1, 2), share=1.5) -> dict:
    """Targets by resharing what capped sources cannot use, step by step."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    open_, left, target = set(names), share * sum(sizes.values()), {}
    while open_:
        total = sum(weight[s] for s in open_)
        over = [s for s in open_ if left * weight[s] / total > 2 * sizes[s]]
        for s in over or open_:
            target[s] = 2 * sizes[s] if over else left * weight[s] / total
        if not over:
            break
        open_ -= set(over)
        left = share * sum(sizes.values()) - sum(2 * sizes[s] for s in names if s not in open_)
    return target


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, prose(i, 5 + i % 60), "en", (["a", "b", "ä", None] + ["a"] * 6)[i % 10], 0) for i in range(1500)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.mix(docs).collect()
    assert {tuple(r) for r in mixing.mix(docs.repartition(7)).collect()} == {tuple(r) for r in found}
    size, taken = defaultdict(int), defaultdict(int)
    source = {r[0]: r[3] for r in rows}
    for r in found:
        assert r.taken in (0, r.size, 2 * r.size) and r.size == len(rows[r.doc_id][1].split())
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    want = water_fill(size)
    for r in found:
        assert r.target == pytest.approx(want[source[r.doc_id]]) and r.source_size == size[source[r.doc_id]]
    assert all(abs(taken[s] - want[s]) <= 64 for s in size)
    copies = mixing.mixed_documents(docs)
    assert copies.columns == docs.columns
    assert Counter(r.doc_id for r in copies.collect()) == Counter({r.doc_id: r.taken // r.size for r in found})


def test_mix_of_odd_rows(spark, odd_docs):
    found = mixing.mix(odd_docs).collect()
    assert len(found) == 10 and all(r.taken <= 2 * r.size for r in found)
    sizes = {r.doc_id: r.size for r in found}
    assert sizes[2] == sizes[3] == sizes[7] == 0 and sizes[9] == len(re.findall(r"\S+", "naïve <|endoftext|> Łódź 数字 it's"))


def test_mix_of_repeated_rows_and_rows_without_an_id(spark):
    rows = [(i if i % 3 else None, prose(i // 2, 20), "en", "s", 0) for i in range(60)]
    docs = spark.createDataFrame(rows * 2, DOCS).withColumn("size", F.lit(1)).withColumn("target", F.lit(2))
    words = sum(r.taken for r in mixing.mix(docs).collect())
    assert words == 20 * mixing.mixed_documents(docs).count()
    assert abs(words - 1.5 * 20 * 120) <= 40
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_better_documents_are_taken_first(spark):
    rows = [(i, "w " * 10, "en", "ab"[i % 2], i % 4) for i in range(4000)]
    found = mixing.mix(spark.createDataFrame(rows, DOCS), share=0.5, quality=1.0 + 9 * (F.col("n_chars") >= 2).cast("int")).collect()
    good, poor = (sum(r.taken for r in found if (r.doc_id % 4 >= 2) == side) for side in (True, False))
    assert good > 1.3 * poor


def test_quality_model_on_held_out_texts(spark):
    junk = lambda i: "!! ".join(w.upper() for w in prose(i, 60).split())
    rows = [(i, prose(i, 60) if i % 3 else junk(i), int(i % 3 > 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.train(docs.where("doc_id < 180"))
    held = quality.score(docs.where("doc_id >= 180"), model).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held)
    assert quality.keep_good(docs, model, 0.5).columns == docs.columns


def test_quality_of_odd_rows(spark, odd_docs):
    empty = spark.createDataFrame([], "doc_id long, text string, label int")
    assert {r.score for r in quality.score(odd_docs, quality.train(empty)).collect()} == {0.5}
    one_label = quality.train(odd_docs.withColumn("label", F.lit(1)))
    assert all(0.5 < r.score < 1 for r in quality.score(odd_docs, one_label).collect())
    assert quality.score(empty, one_label).count() == 0


def test_pair_tables_learn_what_single_features_cannot():
    r = np.random.default_rng(0)
    x = r.random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    both, single = quality.fit(x, y, rounds=60), quality.fit(x, y, rounds=60, pairs=0)
    accuracy = lambda m: ((m.score(x) >= 0.5) == y).mean()
    assert accuracy(both) > 0.97 and accuracy(single) < 0.75


def test_languages_on_held_out_texts(spark, odd_docs):
    words = {name: prose(seed, 60).split() for seed, name in enumerate(("aa", "bb", "cc"))}
    names = list(words)
    text = lambda i: " ".join(random.Random(i).choices(words[names[i % 3]], k=50))
    docs = spark.createDataFrame([(i, text(i), names[i % 3]) for i in range(120)], "doc_id long, text string, lang string")
    dictionaries = language.learn_dictionaries(docs.where("doc_id < 90"))
    held = language.identify(docs.where("doc_id >= 90"), dictionaries).collect()
    assert all(r.lang_pred == names[r.doc_id % 3] and r.score > 0.5 for r in held)
    odd = {r.doc_id: r for r in language.identify(odd_docs, dictionaries).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (2, 3, 7, 8))
    mixed = spark.createDataFrame([(1, text(0) + " " + text(1))], "doc_id long, text string")
    assert language.identify(mixed, dictionaries, min_margin=0.9).first().lang_pred == "und"
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}


def test_languages_with_only_long_texts_are_learnt(spark):
    words = {name: prose(seed, 60).split() for seed, name in enumerate(("aa", "bb"))}
    text = lambda name, seed, n: " ".join(random.Random(seed).choices(words[name], k=n))
    rows = [(i, text("aa", i, 50), "aa") for i in range(30)] + [(100 + i, text("bb", i, 5000), "bb") for i in range(3)]
    assert min(len(t) for _, t, lang in rows if lang == "bb") > 20_000
    dictionaries = language.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(1, text("aa", 500, 50)), (2, text("bb", 500, 50))], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(new, dictionaries).collect()} == {1: "aa", 2: "bb"}
