"""One function per query: read the tables of a folder, run an operator, return its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import (
    edit_fingerprint,
    html_text,
    language,
    mixing,
    packing,
    quality,
    repeated_text,
    similar_texts,
    toxicity,
    url_filter,
    vector_search,
)

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.7
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def held_out() -> Column:
    """Documents that no model may learn from: a quarter, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    return packing.pack(read(spark, folder, "documents"), tokenizer_json())


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each."""
    return edit_fingerprint.edit_sensitivity(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with one and a half times all words takes from each document."""
    return mixing.mix(read(spark, folder, "documents"))


def quality_model(spark: SparkSession, folder: str) -> quality.AdditiveModel:
    """A model of ``labels.quality`` from a bounded sample of the labelled documents that are not held out.

    The sample is drawn from the labels alone, once per id and label, so it is
    small enough to be sent to the documents, whose texts stay where they are.
    """
    labels = read(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    chosen = quality.sample(labels.distinct()).select(F.col("doc_id").alias("_id"), "label")
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return quality.train(docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).drop("_id"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    scored = quality.score(read(spark, folder, "documents"), quality_model(spark, folder))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read(spark, folder, "embeddings").select("vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read(spark, folder, "documents")
    found = language.identify(docs, language.learn_dictionaries(docs.where(~held_out())), min_margin=0.0)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "margin")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract(read(spark, folder, "pages"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page by its URL."""
    return url_filter.judge(read(spark, folder, "pages"), URL_RULES)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document, by the overlap of its word 5-grams."""
    return similar_texts.similar(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is text that occurs more than once, and a digest of the rest."""
    return repeated_text.remove_repeats(read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third, by a checksum of the id, is held out from learning."""
    unseen = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(~unseen).select("doc_id", F.col("toxic").alias("label"))
    chosen = quality.sample(labels.distinct()).select(F.col("doc_id").alias("_id"), "label")
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).drop("_id")
    scored = toxicity.score(docs, toxicity.train(known))
    return scored.select("doc_id", unseen.alias("held_out"), "score", (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"))
