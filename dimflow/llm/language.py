"""Identify the language of texts by how well they compress.

Text compresses best with a dictionary of its own language.  One zstandard
raw-content dictionary per language is filled from labelled documents; a text is
compressed with each, and the dictionary that gives the fewest bytes names the
language.  A small margin over the second best means that the text is mixed, too
short or in no known language.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NOT_LETTERS = re.compile(r"[\W\d_]+")
DICTIONARY_BYTES = 96_000
SAMPLE_DOCS = 80
SAMPLE_CHARS = (100, 20_000)
CHUNK = 4_000
LEVEL = 6
SHARPNESS = 40.0
UNKNOWN = "und"


def letters(text: str) -> str:
    """Lower-case words with single spaces between them."""
    return NOT_LETTERS.sub(" ", text.lower()).strip()


def learn_dictionaries(labelled: DataFrame, seed: int = 5) -> dict[str, bytes]:
    """One dictionary per language from rows of ``doc_id, text, lang``.

    Takes a fixed-size sample: ``SAMPLE_DOCS`` documents per language, of a
    length within ``SAMPLE_CHARS`` (languages that have too few of that length
    take part with shorter ones too, then with longer ones), in the order of a
    hash.  Of each, the first ``2 * DICTIONARY_BYTES // SAMPLE_DOCS`` bytes are learnt.  Null languages and empty texts teach nothing.
    """
    n = F.length("text")
    usable = labelled.where(F.col("lang").isNotNull() & (n > 0))
    choice = F.when(n < SAMPLE_CHARS[0], 1).when(n > SAMPLE_CHARS[1], 2).otherwise(0)
    order = Window.partitionBy("lang").orderBy(choice, F.xxhash64(F.lit(seed), "doc_id"), "text")
    chosen = usable.select("lang", F.row_number().over(order).alias("_k"), "text").where(F.col("_k") <= SAMPLE_DOCS)
    # An equal share of each document: a long one must not fill the dictionary alone.
    share = 2 * DICTIONARY_BYTES // SAMPLE_DOCS

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [letters(t.as_py()).encode("utf-8", "replace")[:share] for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(parts, pa.binary())], names=["lang", "_k", "part"])

    parts: dict[str, list[bytes]] = {}
    for r in sorted(chosen.mapInArrow(run, "lang string, _k int, part binary").collect(), key=lambda r: (r["lang"], r["_k"])):
        parts.setdefault(r["lang"], []).append(bytes(r["part"]))
    return {lang: b" ".join(found)[:DICTIONARY_BYTES] for lang, found in parts.items()}


def _scores(texts: Iterable[str | None], dictionaries: dict[str, bytes]) -> Iterator[tuple[str, float, float]]:
    """Language, confidence and relative margin of each text."""
    import zstandard as zstd

    packers = []
    for lang, raw in sorted(dictionaries.items()):
        d = zstd.ZstdCompressionDict(raw, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        d.precompute_compress(level=LEVEL)
        options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        packers.append((lang, zstd.ZstdCompressor(level=LEVEL, dict_data=d, **options).compress))
    for text in texts:
        words = letters(text or "")
        if not words or not packers:
            yield UNKNOWN, 0.0, 0.0
            continue
        raw = words.encode("utf-8", "replace")
        chunks = [raw[i : i + CHUNK] for i in range(0, len(raw), CHUNK)]
        sizes = sorted((sum(len(pack(c)) for c in chunks), lang) for lang, pack in packers)
        best = sizes[0][0]
        odds = sum(math.exp(-SHARPNESS * (s - best) / best) for s, _ in sizes)
        margin = (sizes[1][0] - best) / best if len(sizes) > 1 else 1.0
        yield sizes[0][1], 1.0 / odds, margin


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01) -> DataFrame:
    """Per row of ``doc_id, text``: ``doc_id, lang_best, lang_pred, score, margin``.

    ``lang_best`` compresses the text best; ``lang_pred`` is the same, or
    ``und`` where the margin over the second best is under ``min_margin`` of the
    size.  ``score`` in [0, 1] grows with the lead over all other languages.
    Whole texts are compressed, in chunks, so that the dictionary matters as
    much at the end of a long text as at its start.  Null texts and texts
    without a letter are ``und`` with score 0; ties go to the first name.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_scores((t.as_py() for t in batch.column(1)), dictionaries))
            best, score, margin = zip(*found) if found else ((), (), ())
            pred = [b if m >= min_margin else UNKNOWN for b, m in zip(best, margin)]
            columns = [batch.column(0), pa.array(best, pa.string()), pa.array(pred, pa.string())]
            columns += [pa.array(score, pa.float64()), pa.array(margin, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_best", "lang_pred", "score", "margin"])

    schema = "doc_id long, lang_best string, lang_pred string, score double, margin double"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
