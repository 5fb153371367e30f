"""Classify paragraphs by licence family using logistic regression on sparse word n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratingflow.llm.batches import TokenizedTexts

UNKNOWN = "unknown"
TRAINING_STEPS = 150
LEARNING_RATE = 0.5
L2_PENALTY = 1e-4
TEMPERATURES = np.geomspace(0.5, 4, 25)


@dataclass(frozen=True)
class NgramFeatures:
    """Sparse binary matrix with ``count`` rows, stored as (paragraph, n-gram) pairs in paragraph order."""

    paragraphs: np.ndarray
    grams: np.ndarray
    count: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``weights``, summing the n-gram weight rows for each paragraph."""
        columns = [
            np.bincount(self.paragraphs, column[self.grams], self.count)
            for column in weights.T
        ]
        return np.transpose(columns)

    def of(self, mask: np.ndarray) -> NgramFeatures:
        """Return the features of the paragraphs selected by the boolean ``mask``."""
        entry_mask = mask[self.paragraphs]
        new_indices = np.cumsum(mask) - 1
        return NgramFeatures(
            new_indices[self.paragraphs[entry_mask]],
            self.grams[entry_mask],
            int(mask.sum()),
        )


@dataclass(frozen=True)
class NgramVocabulary:
    """The unigrams and bigrams used as features. Bigram indices follow unigram indices."""

    words: pa.Array
    pairs: np.ndarray

    @classmethod
    def of(cls, paragraphs: Sequence[str]) -> NgramVocabulary:
        words = _tokenize(pa.array(paragraphs, pa.string()))
        bigrams = words.codes[:-1].astype(np.int64) << 32 | words.codes[1:]
        return cls(words.vocabulary, np.unique(bigrams[np.diff(words.owners) == 0]))

    def __len__(self) -> int:
        return len(self.words) + len(self.pairs)

    def found_in(self, paragraphs: pa.Array) -> NgramFeatures:
        words = _tokenize(paragraphs)
        codes = words.spread(pc.index_in(words.vocabulary, self.words).fill_null(-1))
        positions = np.flatnonzero(codes >= 0)
        codes = codes[positions].astype(np.int64)
        paragraph_ids = words.owners[positions]
        bigrams = codes[:-1] << 32 | codes[1:]
        is_known = (np.diff(positions) == 1) & (np.diff(paragraph_ids) == 0)
        is_known[is_known] = np.isin(bigrams[is_known], self.pairs)
        bigram_ids = len(self.words) + np.searchsorted(self.pairs, bigrams[is_known])
        entries = np.sort(
            np.r_[
                paragraph_ids << 32 | codes,
                paragraph_ids[1:][is_known] << 32 | bigram_ids,
            ]
        )
        return NgramFeatures(
            *np.divmod(entries[np.diff(entries, prepend=-1) > 0], 1 << 32),
            len(paragraphs),
        )


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier and its notice templates. The first of ``families`` is ``UNKNOWN``.

    A family is predicted only if its probability is at least ``least_probability``. ``templates``
    has one column of normalized n-gram weights per template; rarer n-grams have higher weights.
    """

    families: tuple[str, ...]
    grams: NgramVocabulary
    weights: np.ndarray
    intercepts: np.ndarray
    least_probability: float
    templates: np.ndarray
    template_families: np.ndarray

    def identify(self, paragraphs: pa.Array) -> tuple[np.ndarray, ...]:
        """Return indices, families, probabilities and match scores for paragraphs assigned a family.

        The match score is the highest weighted n-gram coverage of any template in that family.
        """
        features = self.grams.found_in(paragraphs)
        probabilities = _softmax(features.times(self.weights) + self.intercepts)
        families = probabilities.argmax(axis=1)
        confidence = probabilities.max(axis=1)
        is_detected = (families > 0) & (confidence >= self.least_probability)
        coverage = features.of(is_detected).times(self.templates)
        match_scores = (
            coverage * (self.template_families == families[is_detected, None])
        ).max(axis=1)
        return (
            np.flatnonzero(is_detected),
            families[is_detected],
            confidence[is_detected],
            match_scores.clip(max=1),
        )


def fit_licence_model(
    examples: Sequence[tuple[str, str]],
    templates: Sequence[tuple[str, str]],
    vocabulary: NgramVocabulary,
    false_positive_rate: float,
) -> LicenceModel:
    """Fit a model from pre-shuffled ``examples`` and from ``templates``, both (paragraph, family) pairs.

    Every fourth example is held out to calibrate the softmax temperature by maximum likelihood and
    to choose a probability threshold that targets ``false_positive_rate`` on unknown examples.
    """
    families = (
        UNKNOWN,
        *sorted({family for _, family in [*examples, *templates]} - {UNKNOWN}),
    )

    def encode_examples(pairs):
        features = vocabulary.found_in(
            pa.array([text for text, _ in pairs], pa.string())
        )
        return features, np.array([families.index(family) for _, family in pairs])

    features, labels = encode_examples(examples)
    is_held_out = np.arange(len(examples)) % 4 == 0
    targets = np.eye(len(families))[labels[~is_held_out]]
    weights, intercepts = _fit_logistic_regression(
        features.of(~is_held_out), targets, len(vocabulary)
    )

    logits = features.of(is_held_out).times(weights) + intercepts
    held_out_labels = labels[is_held_out]
    rows = np.arange(len(held_out_labels))
    temperature = max(
        TEMPERATURES,
        key=lambda t: np.log(_softmax(logits / t)[rows, held_out_labels]).sum(),
    )
    negative_scores = _softmax(logits / temperature)[held_out_labels == 0, 1:].max(
        axis=1
    )
    threshold = float(
        np.quantile(np.r_[negative_scores, 0], 1 - false_positive_rate).clip(0.5, 0.99)
    )

    template_features, template_families = encode_examples(templates)
    template_weights = np.zeros((len(vocabulary), len(templates)))
    template_weights[template_features.grams, template_features.paragraphs] = 1
    template_weights *= np.log(
        1 + len(templates) / np.maximum(template_weights.sum(axis=1, keepdims=True), 1)
    )
    template_weights /= template_weights.sum(axis=0)
    calibrated = weights / temperature, intercepts / temperature
    return LicenceModel(
        families,
        vocabulary,
        *calibrated,
        threshold,
        template_weights,
        template_families,
    )


def _fit_logistic_regression(
    features: NgramFeatures, targets: np.ndarray, num_features: int
):
    """Fit L2-regularized multinomial logistic regression with AdaGrad; return weights and intercepts."""
    transposed = NgramFeatures(features.grams, features.paragraphs, num_features)
    parameters = np.zeros((num_features + 1, targets.shape[1]))
    squared_gradient_sum = np.full(parameters.shape, 1e-6)
    for _ in range(TRAINING_STEPS):
        errors = _softmax(features.times(parameters) + parameters[-1]) - targets
        gradient = np.vstack([transposed.times(errors), errors.sum(axis=0)]) / len(
            targets
        )
        gradient[:-1] += L2_PENALTY * parameters[:-1]
        squared_gradient_sum += gradient**2
        parameters -= LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return parameters[:-1], parameters[-1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _tokenize(paragraphs: pa.Array) -> TokenizedTexts:
    normalized = pc.replace_substring_regex(
        pc.ascii_lower(paragraphs), r"[^\pL\pN\s]+", " "
    )
    return TokenizedTexts.of(pc.replace_substring(normalized, "licence", "license"))
