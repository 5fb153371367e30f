"""Queries that run each corpus operator with its production settings on the tables in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.corpus import assign_fold, read_corpus_table
from ratingflow.llm.decontamination import find_leaks
from ratingflow.llm.language_model import score_with_language_model
from ratingflow.llm.licences import scan_licences, train_licence_classifier
from ratingflow.llm.mixing import mix_sources, repeating_weights
from ratingflow.llm.near_duplicates import near_duplicate_classes
from ratingflow.llm.quality_classifier import fit_quality_classifier, score_quality
from ratingflow.llm.quality_rules import judge_quality
from ratingflow.llm.sentence_spans import remove_repeated_spans
from ratingflow.llm.sharding import ShardSettings, assign_shards
from ratingflow.llm.toxicity import fit_toxicity_model, score_toxicity

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 16 shards that support pruning by language, source and length."""
    return shard_report(read_corpus_table(spark, folder, "documents"))


def shard_report(
    docs: DataFrame, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Return each row's shard and slot, along with the shard balancing strategy.

    ``grown_shard`` is null because the Hilbert curve ranges are recomputed when a shard is added.
    """
    return assign_shards(docs, settings).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit(settings.balance).alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents that contain a benchmark item, with the item and its containment score."""
    docs, items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items).drop("doc_key")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a class of exact and near-duplicates."""
    return near_duplicate_classes(read_corpus_table(spark, folder, "documents")).drop(
        "doc_key"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix sources with weights cycling through 5, 2, 1 and report the words used per document."""
    mix = mix_sources(read_corpus_table(spark, folder, "documents"), repeating_weights)
    return mix.usage().select(
        "doc_key.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "first_slot",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document using fixed rules and the anomaly score of its rule statistics."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    return judge_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly_score",
        "threshold",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a hidden Markov model trained on 90% of the documents."""
    return score_with_language_model(
        read_corpus_table(spark, folder, "documents"), assign_fold(10) == 0
    )


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licence and report the supporting paragraphs."""
    docs = read_corpus_table(spark, folder, "documents")
    return scan_licences(docs, train_licence_classifier(docs))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a k-NN classifier, holding out a fifth of the labels."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    held_out = assign_fold(5) == 0
    scores = score_quality(docs, fit_quality_classifier(docs, labels.where(~held_out)))
    return _with_prediction(scores, held_out, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a learned lexicon, holding out a third of the labels."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    held_out = assign_fold(3) == 1
    scores = score_toxicity(docs, fit_toxicity_model(docs, labels.where(~held_out)))
    return _with_prediction(scores, held_out, TOXICITY_THRESHOLD)


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document without the sentence spans that occur earlier in the corpus."""
    return remove_repeated_spans(read_corpus_table(spark, folder, "documents"))


def _with_prediction(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )
