"""From raw documents to packed training sequences, in five stages.

Low-quality documents go, one document of each group of near copies stays,
repeated passages are cut, sources are mixed to target weights, and the mix is
packed into sequences.  Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.llm import jobs, mixing, packing, quality, repeated_text, similar_texts
from dimflow.session import new_run_dir

#: Bytes from which a repeated passage is cut; 51 words of running text have about 310, and rarely under this.
PASSAGE_BYTES = 240


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality model accepts."""
    return quality.keep_good(docs, jobs.quality_model(spark, sf_dir), jobs.QUALITY_THRESHOLD)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similar_texts.keep_one_of_each(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    return repeated_text.without_repeats(docs, PASSAGE_BYTES)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target sizes."""
    return mixing.mixed_documents(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix as pieces of training sequences."""
    return packing.pack(docs, jobs.tokenizer_json())


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("suffix-array dedup", distinct_passages),
    ("mixing sources to target weights", mixed_sources),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each is written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
