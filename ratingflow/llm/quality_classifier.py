"""Document quality scoring with k-nearest neighbours in a latent semantic space.

A text's terms are its words, their shapes (``Aa,`` for "Well,") and a marker for each consecutive
repeated word, so the space captures form as well as topic. Terms are hashed, weighted by TF-IDF and
projected onto the leading singular vectors of the labelled texts. Each document is compared with
every labelled vector in blocks within its own partition, so no text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import (
    TokenizedTexts,
    to_list_array,
    hash_strings,
    map_arrow_column,
)
from ratingflow.llm.corpus import binary_labels, doc_key, text_or_empty
from ratingflow.operators.joins import balanced_join

# Regex patterns and their replacements, used to convert a word to its shape.
SHAPE_CLASSES = {
    r"[\p{Ll}\p{Lo}\pM]+": "a",
    r"\p{Lu}{2,}": "AA",
    r"\p{Lu}": "A",
    r"\pN+": "0",
}
# Unit vectors are scaled by this and rounded. Their dot products are then exact in single precision,
# so a text's score doesn't depend on which block it is in.
QUANTISATION_SCALE = 2048
BLOCK_ROWS = 256
# Weight of the prior (the mean label), so that a text without neighbours still gets a score.
PRIOR_WEIGHT = 0.01


@dataclass(frozen=True)
class NeighbourSettings:
    """k-NN settings. ``max_labelled`` caps the training documents used for fitting and broadcast."""

    neighbours: int = 9
    max_labelled: int = 10_000
    dimensions: int = 48
    word_terms: int = 768
    shape_terms: int = 255
    sharpness: float = 4.0
    seed: int = 42


@dataclass(frozen=True)
class NeighbourClassifier:
    """k-NN classifier over the training ``vectors`` and their ``labels``.

    ``projection`` maps term weights to the latent space.
    """

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    settings: NeighbourSettings

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _normalise_and_quantise(
            _compute_term_weights(texts, self.settings) @ self.projection
        )

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the neighbours' mean label, weighted by cosine similarity raised to ``sharpness``.

        Ties with the k-th nearest neighbour are included.
        """
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        k = min(self.settings.neighbours, len(self.labels))
        scores = []
        for start in range(0, len(vectors), BLOCK_ROWS):
            similarities = vectors[start : start + BLOCK_ROWS] @ self.vectors.T
            kth_similarity = np.partition(similarities, -k, axis=1)[:, [-k]]
            flat_indices = np.flatnonzero(similarities >= np.maximum(kth_similarity, 1))
            rows, neighbours = np.divmod(flat_indices, len(self.labels))
            weights = (
                similarities[rows, neighbours].astype(float) / QUANTISATION_SCALE**2
            ) ** self.settings.sharpness
            votes = np.bincount(
                rows, weights * self.labels[neighbours], len(similarities)
            )
            weight_sums = np.bincount(rows, weights, len(similarities))
            scores.append(
                (votes + PRIOR_WEIGHT * self.labels.mean())
                / (weight_sums + PRIOR_WEIGHT)
            )
        return np.concatenate(scores)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: NeighbourSettings = NeighbourSettings(),
) -> NeighbourClassifier:
    """Fit on the ``docs`` found in ``labels`` (doc_id, quality), or on a hash-based sample of them.

    Null and conflicting labels are ignored, and duplicate rows count once.
    """

    def extract_features(texts):
        weights = _compute_term_weights(texts, settings).astype(np.float32)
        return [to_list_array(weights.ravel(), np.full(len(texts), weights.shape[1]))]

    labels = binary_labels(labels, "quality")
    matched_labels = balanced_join(
        labels, docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sample_hash = F.xxhash64(F.lit(settings.seed), "doc_id")
    # Both limits cap the sample at ``max_labelled``; the second is needed when ids aren't unique.
    sampled_labels = F.broadcast(
        matched_labels.orderBy(sample_hash).limit(settings.max_labelled)
    )
    texts = docs.select("doc_id", doc_key(), text_or_empty()).join(
        sampled_labels, "doc_id"
    )
    sample = map_arrow_column(
        texts.drop("doc_id"), extract_features, "weights array<float>"
    ).distinct()
    sample = (
        sample.orderBy(F.xxhash64("doc_key")).limit(settings.max_labelled).toArrow()
    )

    feature_count = settings.word_terms + settings.shape_terms + 1
    weights = (
        sample["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, feature_count)
    )
    idf = 1 + np.log((len(weights) + 1) / (np.count_nonzero(weights, axis=0) + 1))
    tfidf = _l2_normalise(weights * idf.astype(np.float32))
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(float))
    rank = max(min(settings.dimensions, len(tfidf)), 1)
    projection = idf[:, None] * eigenvectors[:, -rank:]
    vectors = _normalise_and_quantise(weights @ projection.astype(np.float32))
    return NeighbourClassifier(
        projection, vectors, sample["label"].to_numpy(), settings
    )


def score_quality(docs: DataFrame, classifier: NeighbourClassifier) -> DataFrame:
    """Return (doc_id, score) for each input row. Scores are in [0, 1] and depend only on the text.

    A null or empty text has no neighbours and gets the mean label; without labels every text gets
    0.5. Duplicate rows are each scored, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (classifier.projection, classifier.vectors, classifier.labels)
    )
    settings = classifier.settings

    def score_batch(texts):
        model = NeighbourClassifier(*broadcast_model.value, settings)
        return [model.vote(model.embed(texts))]

    return map_arrow_column(
        docs.select("doc_id", text_or_empty()), score_batch, "score double"
    )


def _compute_term_weights(texts: pa.Array, settings: NeighbourSettings) -> np.ndarray:
    """Return one row per text with the square root of each hashed term's count."""
    words = TokenizedTexts.of(texts)
    shapes = words.vocabulary
    shape_indices = np.arange(len(shapes))
    for pattern, replacement in SHAPE_CLASSES.items():
        encoded = pc.replace_substring_regex(
            shapes, pattern, replacement
        ).dictionary_encode()
        shapes = encoded.dictionary
        shape_indices = encoded.indices.to_numpy()[shape_indices]
    word_terms = hash_strings(pc.utf8_lower(words.vocabulary)) % np.uint64(
        settings.word_terms
    )
    shape_terms = settings.word_terms + hash_strings(shapes) % np.uint64(
        settings.shape_terms
    )

    feature_count = settings.word_terms + settings.shape_terms + 1
    counts = np.zeros(len(texts) * feature_count)
    for terms in (word_terms, shape_terms[shape_indices]):
        flat_indices = (
            words.owners * feature_count + terms.astype(np.int64)[words.codes]
        )
        counts += np.bincount(flat_indices, minlength=len(counts))
    is_repeat = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    counts[feature_count - 1 :: feature_count] = np.bincount(
        words.owners[1:][is_repeat], minlength=len(texts)
    )
    return np.sqrt(counts).reshape(len(texts), feature_count)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _normalise_and_quantise(vectors: np.ndarray) -> np.ndarray:
    return np.rint(_l2_normalise(vectors) * QUANTISATION_SCALE).astype(np.float32)
