"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the output of the previous stage. ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage handles nulls in any column, empty
text, duplicate rows and empty input, and ignores columns outside the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingflow.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from ratingflow.llm.decontamination import drop_contaminated
from ratingflow.llm.mixing import mix_sources, repeating_weights
from ratingflow.llm.near_duplicates import drop_near_duplicates
from ratingflow.llm.quality_rules import drop_low_quality
from ratingflow.llm.queries import shard_report
from ratingflow.workspace import keeps_only_result, release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and anomalous documents, including those with null or empty text."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS), labels)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null or empty text never matches."""
    benchmark_items = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark_items)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times, with source weights cycling through 5, 2, 1.

    Upsampled copies keep their doc_id. A null source is treated as its own source, and documents
    with no words are never sampled.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_sources(docs, repeating_weights).documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, to a slot in one of 16 balanced shards."""
    return shard_report(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the shard and slot of every sampled row.

    Each stage's output is checkpointed as Parquet in the shared directory and read back by the
    next stage, so losing an executor requires recomputing at most one stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
        release(previous_docs)
    return docs
