"""Document quality filtering with two fixed rules and an isolation forest on rule statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.corpus import binary_labels, drop_rejected_docs
from ratingflow.llm.isolation_forest import ForestSettings, fit_isolation_forest
from ratingflow.llm.rule_statistics import (
    COUNT_COLUMNS,
    rule_rates,
    compute_rule_statistics,
)
from ratingflow.operators.joins import balanced_join
from ratingflow.workspace import keeps_only_result, materialize, release

SCORE_STEPS = 1000


@dataclass(frozen=True)
class QualityRuleSettings:
    """Settings for the fixed rules and anomaly detection.

    ``fallback_threshold`` is used if either class has fewer than ``min_labels`` labelled documents.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    forest: ForestSettings = ForestSettings(least_span=0.4)
    min_labels: int = 3
    fallback_threshold: float = 0.55


@keeps_only_result
def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualityRuleSettings = QualityRuleSettings(),
) -> DataFrame:
    """Return doc_id, rule statistics, base_failed, anomaly_score, threshold and kept for each row.

    ``base_failed`` flags too few words or too much repetition. Any other document is kept if its
    anomaly score is below the threshold, which minimises classification errors on all documents in
    ``labels`` (doc_id, quality) that pass both rules. ``doc_key`` is appended as the last column.

    A null or empty text has no words and fails. Identical texts get the same result regardless of
    id. Null and conflicting labels are ignored, and empty input produces empty output.
    """
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > settings.max_repeat_percent * F.col("n_words")
    statistics = materialize(compute_rule_statistics(docs))
    forest = fit_isolation_forest(statistics, rule_rates(), "doc_key", settings.forest)
    scored = materialize(
        statistics.select(
            "doc_key.doc_id",
            *COUNT_COLUMNS,
            ((F.col("n_words") < settings.min_words) | too_repetitive).alias(
                "base_failed"
            ),
            forest.score_column(rule_rates()).alias("anomaly_score"),
            "doc_key",
        )
    )
    threshold = _calibrate_threshold(
        scored.where(~F.col("base_failed")), labels, settings
    )
    is_accepted = ~F.col("base_failed") & (F.col("anomaly_score") < threshold)
    return scored.select(
        *scored.columns[:-1],
        F.lit(threshold).alias("threshold"),
        is_accepted.alias("kept"),
        "doc_key",
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualityRuleSettings = QualityRuleSettings(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``judge_quality``, unchanged."""
    quality_results = judge_quality(docs, labels, settings)
    rejected_keys = materialize(quality_results.where(~F.col("kept")).select("doc_key"))
    release(quality_results)
    return drop_rejected_docs(docs, rejected_keys)


def _calibrate_threshold(
    scored: DataFrame, labels: DataFrame, settings: QualityRuleSettings
) -> float:
    """Pick the threshold with the fewest errors from a score histogram, taking the median on ties."""
    labelled = balanced_join(
        scored, binary_labels(labels, "quality"), "doc_id", "inner"
    )
    score_bin = F.floor(F.col("anomaly_score") * SCORE_STEPS)
    histogram = np.zeros((2, SCORE_STEPS + 1), np.int64)
    for label, bin_index, count in (
        labelled.groupBy("label", score_bin).count().collect()
    ):
        histogram[label, bin_index] = count
    if histogram.sum(axis=1).min() < settings.min_labels:
        return settings.fallback_threshold
    false_positives, true_positives = histogram.cumsum(axis=1)
    errors = false_positives - true_positives
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] + 1) / SCORE_STEPS
