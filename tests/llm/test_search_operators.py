"""Near copies, repeated passages, vector search, page text, URLs and the pipeline, on small rows built here."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dimflow.llm import html_text, jobs, repeated_text, similar_texts, url_filter, vector_search
from dimflow.llm.grouping import components
from tests.llm.test_text_operators import prose


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    found = defaultdict(set)
    for r in components(spark.createDataFrame(edges, "a long, b long"), "test").collect():
        found[r.root].add(r.node)
    assert sorted(map(sorted, found.values())) == [list(range(21)), list(range(100, 140))]
    assert all(root in nodes for root, nodes in found.items())


def brute_links(texts: list[tuple[int, str | None]], threshold: float) -> Counter:
    grams = []
    for doc_id, text in texts:
        w = (text or "").lower().split()
        grams.append((doc_id, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}))
    links: Counter = Counter()
    for i, (a, x) in enumerate(grams):
        for b, y in grams[:i]:
            if len(x & y) >= threshold * len(x | y):
                links[a] += 1
                links[b] += 1
    return links


def edited(text: str, seed: int, edits: int) -> str:
    r, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[r.randrange(len(words))] = f"edit{r.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [512, 7])
def test_near_copies_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similar_texts, "BLOCK", block)
    base = prose(1, 200)
    texts = [(i, edited(base, i, i % 5)) for i in range(40)] + [(100 + i, prose(50 + i, 30)) for i in range(20)]
    texts += [(200, None), (201, ""), (202, "a few words"), (203, "A few  words"), (204, prose(9, 9000)), (205, texts[3][1])]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts], "doc_id long, text string, links int, key int")
    found = {r.doc_id: r for r in similar_texts.similar(docs).collect()}
    want = brute_links(texts, 0.8)
    assert {i: r.links for i, r in found.items()} == {i: want[i] for i, _ in texts}
    assert found[200].class_id == found[201].class_id != found[202].class_id == found[203].class_id
    assert len({found[i].class_id for i in range(100, 120)}) == 20
    kept = similar_texts.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.class_id for r in found.values()})


def test_near_copies_among_repeated_rows_and_rows_without_an_id(spark):
    base, other = prose(1, 200), prose(2, 200)
    rows = [(1, base), (1, base), (2, edited(base, 1, 1)), (None, edited(base, 2, 1)), (None, other), (None, other), (5, prose(3, 50)), (5, prose(3, 50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.links for r in similar_texts.similar(docs).collect()) == [1, 1, 1, 1, 3, 3, 3, 3]
    kept = similar_texts.keep_one_of_each(docs).collect()
    assert len(kept) == 3 and {(None, other), rows[-1]} <= {tuple(r) for r in kept}


def test_near_copies_of_nothing(spark):
    assert similar_texts.similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bands_reach_the_recall():
    for threshold, recall in ((0.8, 0.9995), (0.9, 0.99)):
        bands, rows = similar_texts.choose_bands(threshold, recall)
        assert 1 - (1 - threshold**rows) ** bands >= recall and bands <= similar_texts.MAX_BANDS


def brute_cut(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k : k + length] for b in raw.values() for k in range(len(b) - length + 1))
    found = {}
    for i, b in raw.items():
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k : k + length] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        found[i] = (len(b), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    return found


@pytest.mark.parametrize("large", [8192, 3])
def test_repeated_passages_match_a_full_comparison(spark, monkeypatch, large):
    monkeypatch.setattr(repeated_text, "LARGE_BUCKET", large)
    r = random.Random(4)
    shared = [prose(i, 100) for i in range(4)]
    texts: dict[int, str | None] = {i: prose(100 + i, r.randint(1, 120)) + " é " + r.choice(shared)[r.randrange(200) :] + prose(200 + i, 40) for i in range(40)}
    texts |= {50: None, 51: "", 52: "x" * 399, 53: "y" * 401, 54: "ab" * 900, 55: texts[0], 56: shared[0][:400], 57: shared[0][1:400], 58: "ñ" * 450}
    docs = spark.createDataFrame([(i, t, 7, "c") for i, t in texts.items()], "doc_id long, text string, n_chars int, start string")
    found = {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, x.kept_sha256) for x in repeated_text.remove_repeats(docs).collect()}
    assert found == brute_cut(texts, 400)
    cut = {x.doc_id: x for x in repeated_text.without_repeats(docs).collect()}
    assert cut[55].text == "" or len(cut[55].text) < len(texts[55])
    assert cut[52].text == texts[52] and cut[50].text is None and cut[54].n_chars == len(cut[54].text)


def test_sorting_memory_does_not_grow_with_the_batch():
    r = random.Random(6)

    def peak(ranges: int, per_bucket: int) -> int:
        batch = pa.RecordBatch.from_pydict({
            "key": [i // per_bucket for i in range(ranges)], "doc_id": list(range(ranges)), "start": pa.array([0] * ranges, pa.int32()),
            "settled": [False] * ranges, "large": [False] * ranges, "context": [r.randbytes(560) for _ in range(ranges)],
        })
        tracemalloc.start()
        assert not list(repeated_text._sort_buckets([batch], 400))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(24_000, 4) < 1.3 * peak(6_000, 4) < 200e6
    assert peak(2 * repeated_text.LARGE_BUCKET, repeated_text.LARGE_BUCKET) < 300e6


@pytest.mark.parametrize("seed", range(4))
def test_cover_ranks_find_the_same_repeats_as_a_full_comparison(seed):
    r = random.Random(seed)
    part = bytes(r.choices(b"ab", k=900))
    raw = part[: 500 + seed] + bytes(r.choices(b"ab", k=r.randrange(30))) + part[100:] + b"a" * 450
    at = np.array(sorted(r.sample(range(len(raw) - 399), 700)))
    seen = Counter(raw[i : i + 400] for i in at)
    assert repeated_text.repeated_suffixes(raw, at).tolist() == [seen[raw[i : i + 400]] > 1 for i in at]


def test_passages_of_repeated_rows_and_rows_without_an_id(spark):
    shared = prose(1, 100)
    rows = [(1, prose(2, 90)), (1, prose(2, 90)), (None, prose(3, 10) + shared), (None, prose(4, 10) + shared), (3, prose(5, 90)), (None, None)]
    docs = spark.createDataFrame([(i, t, t and len(t)) for i, t in rows], "doc_id long, text string, n_chars int")
    cut = repeated_text.without_repeats(docs).collect()
    assert Counter(r.text for r in cut) == Counter(["", "", prose(3, 10), prose(4, 10), rows[4][1], None])
    assert all(r.n_chars == (r.text if r.text is None else len(r.text)) for r in cut)
    assert repeated_text.remove_repeats(docs).where("n_removed > 0").count() == 4


def test_columns_named_like_helper_columns_stay(spark):
    text = prose(1, 100)
    docs = spark.createDataFrame([(1, text, 1, 2, 3), (2, text, 4, 5, 6)], "doc_id long, text string, _id int, _kept int, _spans int")
    assert similar_texts.keep_one_of_each(docs).collect() == docs.where("doc_id = 1").collect()
    assert sorted(map(tuple, repeated_text.without_repeats(docs).collect())) == [(1, "", 1, 2, 3), (2, "", 4, 5, 6)]


@pytest.mark.parametrize("length", [64, 240, 311])
def test_repeated_passages_of_other_lengths(spark, monkeypatch, length):
    monkeypatch.setattr(repeated_text, "LARGE_BUCKET", 20)
    r = random.Random(length)
    shared = [prose(i, 60) for i in range(4)]
    texts = {i: prose(100 + i, r.randint(1, 40)) + " é " + r.choice(shared)[r.randrange(150) :] + prose(200 + i, 20) for i in range(40)}
    texts |= {50: "ab" * 400, 51: shared[0][:length], 52: shared[0][1:length], 53: "ñ" * length}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, x.kept_sha256) for x in repeated_text.remove_repeats(docs, length).collect()}
    assert found == brute_cut(texts, length)


@pytest.mark.parametrize("length", range(64, 78))
def test_suffixes_of_any_length_match_a_full_comparison(length):
    r = random.Random(length)
    part = bytes(r.choices(b"ab", k=300))
    changed = [part[:k] + b"c" + part[k + 1 :] for k in range(100, 200, 9)]
    raw = part + b"".join(changed)
    at = np.arange(len(raw) - length + 1)
    seen = Counter(raw[i : i + length] for i in at)
    assert repeated_text.repeated_suffixes(raw, at, length).tolist() == [seen[raw[i : i + length]] > 1 for i in at]


def test_corpus_loses_repeated_passages_of_51_words(spark):
    shared = ("the old mill by the river was sold to a young family who wanted to bake their own bread and so they cleaned "
              "the stones and mended the wheel until one bright morning in early spring the first flour fell into the white "
              "sacks and people came from every village nearby to taste it")
    shared = " ".join(shared.split()[:51])
    assert len(shared.split()) == 51 and len(shared) < 400
    docs = spark.createDataFrame([(i, f"{prose(i, 80)} {shared} {prose(10 + i, 80)}") for i in range(2)], "doc_id long, text string")
    cut = corpus_pipeline.distinct_passages(spark, docs, "").collect()
    assert len(cut) == 2 and not any("old mill" in r.text or "village" in r.text for r in cut)


def test_repeated_passages_of_nothing(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("spread", [3, 300])
def test_top_k_matches_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    r = np.random.default_rng(spread)
    x = r.integers(-spread, spread, (300, 10))  # a small spread makes many ties
    rows = [(i, [float(v) / 256 for v in x[i]], 0) for i in range(300)]
    rows += [(300, None, 0), (350, [float("nan")] * 10, 0), (400, [None] * 10, 0), (450, [float("inf")] + [0.0] * 9, 0), (500, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    vectors = table.select("vec_id", vector_search.quantised(F.col("embedding")).alias("vector"), "rank")
    found = defaultdict(list)
    for row in vector_search.top_k(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.rank, row.vec_id, row.score))
    assert set(found) == set(range(0, 300, 50))
    for q in found:
        score = x @ x[q]
        best = sorted((-int(s), i) for i, s in enumerate(score) if i != q)[:5]
        assert found[q] == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]


def test_top_k_deals_vectors_to_a_grid(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "GROUP_BYTES", 8 * 8 * 10)
    monkeypatch.setattr(vector_search, "BLOCK", 32)
    x = np.random.default_rng(7).integers(-300, 300, (200, 8))
    vectors = spark.createDataFrame([(i, [int(v) for v in x[i]]) for i in range(200)], "vec_id long, vector array<long>")
    found = vector_search.top_k(vectors, F.col("vec_id") % 4 == 0, k=3)
    # A join would pair every block of queries with every block of candidates, or broadcast one side.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Broadcast" not in plan
    best = [(q, s + 1, i, int(x[i] @ x[q])) for q in range(0, 200, 4)
            for s, i in enumerate(sorted((i for i in range(200) if i != q), key=lambda i: (-int(x[i] @ x[q]), i))[:3])]
    assert sorted(map(tuple, found.collect())) == best


def test_top_k_of_a_repeated_query(spark):
    vectors = spark.createDataFrame([(0, [1, 1])] * 3 + [(i, [i, 0]) for i in range(1, 9)], "vec_id long, vector array<long>")
    found = vector_search.top_k(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, k, 9 - k, 9 - k) for k in range(1, 6)]


def test_top_k_of_few_vectors(spark):
    one = spark.createDataFrame([(50, [1]), (51, [2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in vector_search.top_k(one, F.col("vec_id") == 50).collect()] == [(50, 1, 51, 2)]
    assert vector_search.top_k(one.where("vec_id < 0"), F.col("vec_id") == 50).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p><p>no</p>";</script></head><body>
<header><p>Site name and slogan</p></header><nav><ul><li><a href=/a>Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="ad">Buy this now</div>{open}<h1>Title &amp; more</h1><p><b>First   &eacute;\n paragraph<br><p>Short.</p>
<form><input value=x>Sign up</form><p>A longer last paragraph with several words in it.</p>{close}
<aside>Read also</aside><section id="comments"><p>A reader's long comment that goes on and on, longer than the text itself.</p></section>
<footer>&copy; Site</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_article_text_without_the_rest(tag):
    page = PAGE.format(open=f"<{tag}>", close=f"</{tag}>")
    assert html_text.main_text(page) == "Title & more First é paragraph Short. A longer last paragraph with several words in it."


@pytest.mark.parametrize("wrapper", ["no-sidebar", "has-sidebar", "page has_sidebar", "sidebar", "widget-content"])
def test_names_do_not_cost_a_page_its_text(wrapper):
    page = f"<nav>Menu</nav><div class='{wrapper}'><div class='ad-box'>Buy</div><main><p>The story.</p><p class='share-price'>Shares rose.</p></main></div>"
    page += "<div class='comment-list'><p>A much longer comment by some reader of the story.</p></div><div id=share-buttons>Send</div>"
    assert html_text.main_text(page) == "The story. Shares rose."
    assert html_text.main_text(f"<div class='{wrapper}'><p>The whole story.</p></div>") == "The whole story."
    assert html_text.main_text("<div class='comments sidebar'><p>Only a comment.</p></div>") == ""


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<nav>only a menu</nav>"), (4, "u", "plain text"), (4, "u", "plain text"), (5, "u", "<p>open <i>tags"), (6, "u", "<" * 50)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = html_text.extract(pages).collect()
    assert len(found) == 7 and all(r.n_chars == len(r.text) for r in found)
    assert {r.page_id: r.text for r in found if r.page_id < 6} == {1: "", 2: "", 3: "", 4: "plain text", 5: "open tags"}


def test_page_text_outside_the_only_article_element():
    story = [prose(i, 40) for i in range(5)]
    body = "".join(f"<p>{p}</p>" for p in story)
    teaser = "<article><a href='/1'>Another story</a></article><ul><li><a href='/2'>Home</a><li><a href='/3'>News</a></ul>"
    assert html_text.main_text(f"<body><div>{body}</div><div>{teaser}</div></body>") == " ".join(story)
    assert html_text.main_text(f"<main><article>{body}</article><div><a href='/1'>Another story</a></div></main>") == " ".join(story)


def test_urls_follow_the_longest_rule(spark):
    urls = {
        1: ("http://EXAMPLE.com/en/1", "example.com/en/", "block"), 2: ("https://www.example.com/en/?q=a://b/", "www.example.com/en/", "allow"),
        3: ("http://a.www.example.com/en/x#y", "www.example.com/en/", "allow"), 4: ("http://b.com/en/", "com/", "allow"),
        5: ("http://b.com", None, "allow"), 6: ("ftp://x.net/es/1", "net/es/", "block"), 7: ("http://xnet/es/1", None, "allow"),
        8: (None, None, "allow"), 9: ("no scheme.com/", None, "allow"), 10: ("", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in urls.items()], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.judge(pages, jobs.URL_RULES).collect()}
    assert {i: (r.rule, r.verdict) for i, r in found.items()} == {i: u[1:] for i, u in urls.items()}
    assert (found[1].host, found[1].path, found[5].path, found[8].host) == ("example.com", "/en/1", "", "")


def test_word_model_blocks_joined_names(spark):
    good = [f"http://{a}.org/{b}" for a in ("garden", "river", "history") for b in ("news", "about", "tools")] * 20
    bad = [f"http://{a}-casino.org/{b}" for a in ("lucky", "royal") for b in ("bonus", "win")] * 20
    new = ["http://luckycasino.org/bonus", "http://gardenhistory.org/about"]
    pages = spark.createDataFrame(list(enumerate(good + bad + new)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_filter.judge(pages, {}).collect()}
    n = len(good) + len(bad)
    assert (found[n], found[n + 1]) == ("block", "allow")
    assert all(found[i] == ("allow" if i < len(good) else "block") for i in range(n))


def test_rare_words_count_in_the_word_model(spark, monkeypatch):
    urls = [f"http://{a}.org/{b}" for a in ("garden", "river", "history") for b in ("news", "about", "tools")] * 5
    urls += ["http://casino.org/quince", "http://casino.org/quince", "http://melon.org/quince", "http://melon.org/fig"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    scores = lambda: {r.page_id: r.score for r in url_filter.judge(pages, {}).collect()}
    whole = scores()
    monkeypatch.setattr(url_filter, "MODEL_WORDS", 4)
    assert scores() == pytest.approx(whole)


def test_splitter_finds_words():
    s = url_filter.Splitter({"cheap": 50, "pills": 40, "heap": 5, "pill": 5, "s": 1})
    assert s.split("cheappills") == ("cheap", "pills") and s.split("qzx") == ("qzx",) and s.split("") == ()


def test_pipeline_keeps_clean_documents(spark, sf_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, run in corpus_pipeline.STAGES[:2]:
        kept = run(spark, docs, sf_dir)
        assert kept.columns == docs.columns
        assert 0.7 * docs.count() < kept.count() < docs.count()
    packed = corpus_pipeline.run(spark, sf_dir)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
    assert packed.count() > 500


def test_names_split_like_an_exhaustive_search():
    r = random.Random(3)
    counts = {"".join(r.choices("abc", k=r.randint(1, 4))): r.randint(1, 60) for _ in range(12)}
    s = url_filter.Splitter(counts)

    def cost(words):
        return sum(s.cost.get(w, s.unknown + url_filter.UNKNOWN_LETTER * len(w)) for w in words)

    for _ in range(150):
        name = "".join(r.choices("abcx", k=r.randint(1, 9)))
        ways = []
        for cuts in range(2 ** (len(name) - 1)):
            ends = [i for i in range(1, len(name)) if cuts >> (i - 1) & 1] + [len(name)]
            ways.append([name[a:b] for a, b in zip([0, *ends], ends)])
        found = s.split(name)
        assert "".join(found) == name
        assert cost(found) == pytest.approx(min(map(cost, ways)))


def test_an_unknown_name_stays_whole_at_any_length():
    s = url_filter.Splitter({"cheap": 50, "pills": 40})
    assert s.split("xyz" * 50) == ("xyz" * 50,)
    assert s.split("cheap" + "q" * 60) == ("cheap", "q" * 60)


def test_urls_of_an_empty_table(spark):
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string"), {"net/": "block"}).collect() == []


def test_bands_for_low_and_full_similarity():
    assert similar_texts.choose_bands(0.3, 0.9995) == (22, 1)
    assert similar_texts.choose_bands(1.0, 0.9995)[0] == 1
    with pytest.raises(ValueError, match="recall"):
        similar_texts.choose_bands(0.1, 0.9995)
