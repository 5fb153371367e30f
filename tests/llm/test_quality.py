"""Tests for quality rules and the k-NN classifier: exact counts and held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratingflow.llm.isolation_forest import fit_isolation_forest
from ratingflow.llm.quality_classifier import (
    PRIOR_WEIGHT,
    QUANTISATION_SCALE,
    NeighbourSettings,
    fit_quality_classifier,
    score_quality,
)
from ratingflow.llm.quality_rules import judge_quality
from tests.llm.support import (
    LABELS_SCHEMA,
    assert_one_result_per_row,
    documents,
    edge_case_rows,
    prose,
    document_row,
    table,
    tokenize,
)
from tests.support import assert_same_rows

# Corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "### "),
    lambda text: " ".join(f"{word} {word} {word}" for word in text.split()),
)


def is_high_quality(doc_id):
    return doc_id % 9 != 0


def make_text(doc_id):
    text = prose(doc_id, 40 + doc_id % 200)
    return text if is_high_quality(doc_id) else TEXT_CORRUPTIONS[doc_id % 4](text)


ROWS = [
    *(document_row(doc_id, make_text(doc_id)) for doc_id in range(600)),
    document_row(700, "a b c d e f a b c d e " + prose(700, 39)),
    document_row(701, "a b c d e f a b c d e " + prose(701, 38)),
    document_row(702, "x x x x x x\n\n \nx x x x x x\n<x> & 100%\r\n<x> & 100%"),
    document_row(703, make_text(5)),
    *edge_case_rows(),
]
TRAINING_LABELS = [
    *((doc_id, int(is_high_quality(doc_id)), None) for doc_id in range(300)),
    *[
        (9001, 0, None),
        (9001, 1, None),
        (9002, None, None),
        (None, 1, None),
        (8888, 0, None),
    ],
]


def base_counts(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    counts = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, len(words) < 10 or 100 * len(repeated) > 20 * len(words)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS)


@pytest.fixture(scope="module")
def labels(spark):
    return table(spark, TRAINING_LABELS, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def verdicts(docs, labels):
    return judge_quality(docs, labels).collect()


def test_rule_counts_are_exact(verdicts):
    expected = [(doc_id, *base_counts(text)) for doc_id, text, *_ in ROWS]
    assert_same_rows([(*row[:6], row.base_failed) for row in verdicts], expected)
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_isolation_forest_rejects_unlabelled_low_quality_docs_that_pass_base_rules(
    verdicts,
):
    held_out = [row for row in verdicts if row.doc_id in range(300, 600)]
    assert not any(row.base_failed for row in held_out)
    assert np.mean([row.kept for row in held_out if is_high_quality(row.doc_id)]) > 0.98
    assert (
        np.mean([row.kept for row in held_out if not is_high_quality(row.doc_id)]) < 0.1
    )


def test_outliers_get_higher_anomaly_scores(spark):
    samples = np.random.default_rng(0).normal(size=(2000, 2))
    points_df = table(
        spark, enumerate(samples.tolist()), "key long, point array<double>"
    )
    forest = fit_isolation_forest(points_df, F.col("point"), "key")
    inlier, borderline, outlier = forest.scores(
        np.array([[0.0, 0.0], [1.5, 1.5], [6.0, -6.0]])
    )
    assert inlier < 0.45 < borderline < 0.65 < outlier


def test_uses_fallback_threshold_without_labels(spark):
    duplicates_df = documents(spark, [document_row(1, prose(1))] * 5)
    result_df = judge_quality(duplicates_df, table(spark, [], LABELS_SCHEMA))
    assert_same_rows(
        result_df.select("anomaly_score", "threshold", "kept"), [(0.5, 0.55, True)] * 5
    )


@pytest.fixture(scope="module")
def classifier(docs, labels):
    return fit_quality_classifier(docs, labels, NeighbourSettings(max_labelled=280))


@pytest.fixture(scope="module")
def scores(docs, classifier):
    results = score_quality(docs, classifier).collect()
    assert_one_result_per_row(results, ROWS)
    return dict(results)


def test_knn_predicts_quality_of_held_out_documents(scores):
    assert all(
        (scores[doc_id] >= 0.3) == is_high_quality(doc_id) for doc_id in range(300, 600)
    )
    assert all(0 <= score <= 1 for score in scores.values())


def test_score_matches_exact_knn_weighted_vote(classifier, scores):
    assert len(classifier.labels) == 280
    for doc_id in range(0, 600, 13):
        (vector,) = classifier.embed(pa.array([make_text(doc_id)]))
        cosines = classifier.vectors.astype(float) @ vector / QUANTISATION_SCALE**2
        weights = np.where(cosines >= np.sort(cosines)[-9], cosines, 0).clip(0) ** 4
        votes = weights @ classifier.labels + PRIOR_WEIGHT * classifier.labels.mean()
        assert scores[doc_id] == pytest.approx(votes / (weights.sum() + PRIOR_WEIGHT))


def test_score_depends_only_on_text(classifier, scores):
    assert scores[703] == scores[5]
    assert scores[9001] == scores[9002] == pytest.approx(classifier.labels.mean())


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, ROWS[:3])
    classifier = fit_quality_classifier(docs_df, table(spark, [], LABELS_SCHEMA))
    assert [row.score for row in score_quality(docs_df, classifier).collect()] == [
        0.5
    ] * 3


def test_empty_input(spark, labels):
    empty_df = documents(spark, [])
    assert judge_quality(empty_df, labels).isEmpty()
    assert score_quality(empty_df, fit_quality_classifier(empty_df, labels)).isEmpty()
