"""Tests of the HMM language model against brute-force path enumeration and on held-out text."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingflow.llm.hidden_markov import (
    TRANSITION_SMOOTHING,
    HiddenMarkovModel,
    PackedSequences,
)
from ratingflow.llm.language_model import (
    LanguageModelSettings,
    score_with_language_model,
)
from tests.llm.support import documents, edge_case_rows, prose, document_row
from tests.support import assert_same_rows

SMALL_MODEL_SETTINGS = LanguageModelSettings(
    states=4, token_symbols=40, ending_symbols=8, broadcast_tokens=50
)
MODEL = replace(
    HiddenMarkovModel.at_random(np.arange(1.0, 5.0), states=3, seed=0),
    initial=np.array([0.5, 0.3, 0.2]),
    transition=np.random.default_rng(0).dirichlet(np.ones(3), size=3),
)
SEQUENCES = [[2], [0, 3, 3, 1, 2], [1, 0], [3, 2, 0, 0, 1], [0, 1, 2]]


def pack_sequences(sequences):
    return np.concatenate(sequences), np.array(list(map(len, sequences)))


def enumerate_state_paths(symbols):
    """Yield every hidden state path and its joint probability with ``symbols``."""
    for states in product(range(3), repeat=len(symbols)):
        trans_prob = math.prod(MODEL.transition[pair] for pair in pairwise(states))
        yield states, MODEL.initial[states[0]] * trans_prob * MODEL.emission[
            symbols, states
        ].prod()


def test_forward_algorithm_matches_path_enumeration():
    expected = [
        math.log10(sum(prob for _, prob in enumerate_state_paths(symbols)))
        for symbols in SEQUENCES
    ]
    assert MODEL.log10_likelihoods(
        PackedSequences.of(*pack_sequences(SEQUENCES))
    ) == pytest.approx(expected)


def test_expected_counts_match_path_enumeration():
    expected = np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        likelihood = sum(prob for _, prob in enumerate_state_paths(symbols))
        for states, prob in enumerate_state_paths(symbols):
            for prev_state, state, symbol in zip((-1, *states), states, symbols):
                expected[[1 + prev_state, 4 + symbol], state] += prob / likelihood
    assert np.allclose(
        MODEL.expected_counts(PackedSequences.of(*pack_sequences(SEQUENCES))),
        expected,
        atol=1e-5,
    )


def test_chunked_sequences_count_each_symbol_once():
    chunks = list(
        PackedSequences.in_stretches(*pack_sequences(SEQUENCES), longest=2, at_a_time=5)
    )
    emission_counts = sum(map(MODEL.expected_counts, chunks))[4:].sum(axis=1)
    assert len(chunks) > 2 and np.allclose(
        emission_counts, np.bincount(pack_sequences(SEQUENCES)[0])
    )


def test_baum_welch_never_decreases_likelihood():
    sequences = PackedSequences.of(*pack_sequences([[0, 1, 2, 3] * 200] * 5))
    model = MODEL
    likelihoods = []
    for _ in range(6):
        likelihoods.append(model.log10_likelihoods(sequences).sum())
        model = HiddenMarkovModel.from_counts(
            model.expected_counts(sequences), np.ones(4)
        )
    assert likelihoods == sorted(likelihoods)


def is_held_out(doc_id):
    return doc_id is None or doc_id % 5 == 0


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def test_counts_and_base_scores_use_full_vocabulary(spark):
    rows = [
        *(document_row(doc_id, prose(doc_id)) for doc_id in range(1, 40)),
        *edge_case_rows(),
    ]
    counts = Counter(
        token for row in rows if not is_held_out(row[0]) for token in tokens(row[1])
    )
    total = counts.total()

    def expected_row(doc_id, text, *_):
        freqs = np.array([counts[token] for token in tokens(text)])
        base_score = np.log10((freqs + 0.1) / (total + 0.1 * (len(counts) + 1))).sum()
        return (
            doc_id,
            is_held_out(doc_id),
            len(freqs),
            np.count_nonzero(freqs),
            total,
            base_score,
        )

    docs = documents(spark, rows)
    scored = score_with_language_model(
        docs, F.col("doc_id") % 5 == 0, SMALL_MODEL_SETTINGS
    ).collect()
    assert_same_rows([row[:6] for row in scored], [expected_row(*row) for row in rows])
    # Lower bound: some state emits each token with at least its unigram probability, and
    # transition smoothing makes that state always reachable.
    min_log_transition = math.log10(TRANSITION_SMOOTHING / SMALL_MODEL_SETTINGS.states)
    assert all(
        row.base_score + row.n_tokens * min_log_transition < row.score < 0
        for row in scored
    )
    assert sum(row.score - row.base_score for row in scored) > -0.01 * total


def test_model_learns_word_order_regardless_of_broadcast_limit(spark):
    rng = random.Random(0)
    word_classes = [
        [f"{stem}{suffix}" for stem in range(30)] for suffix in ("xa", "yb", "zc")
    ]
    texts = [
        [rng.choice(word_class) for word_class in word_classes * 20] for _ in range(100)
    ]
    texts.append(rng.sample(texts[0], 60))
    docs = documents(
        spark, [document_row(i, " ".join(words)) for i, words in enumerate(texts)]
    )
    scored, broadcast_scored = (
        sorted(
            score_with_language_model(
                docs, F.col("doc_id") % 5 == 0, settings
            ).collect()
        )
        for settings in (
            SMALL_MODEL_SETTINGS,
            replace(SMALL_MODEL_SETTINGS, broadcast_tokens=1000),
        )
    )
    assert all(row.score > row.base_score + 10 for row in scored[:100:5])
    assert (
        scored[100].score
        < scored[100].base_score
        == pytest.approx(scored[0].base_score)
    )
    assert np.allclose(
        [row.score for row in scored], [row.score for row in broadcast_scored]
    )


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    (scored,) = score_with_language_model(
        documents(spark, [document_row(1, "a b")]), F.lit(True)
    ).collect()
    assert scored[2:6] == (3, 0, 0, pytest.approx(0)) and math.isfinite(scored.score)


def test_empty_input_returns_no_rows(spark):
    assert score_with_language_model(documents(spark, []), F.lit(False)).isEmpty()
