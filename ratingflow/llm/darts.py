"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash", 2020).

Each element has a weight-by-rank plane containing points ("darts") at positions fixed by hashing.
A dart hits a set if it lies below the set's weight for that element. Each dart maps to one
signature coordinate, which stores the minimum rank of its hits. Two sets match in a coordinate with
probability equal to their weighted Jaccard similarity. A signature of ``k`` coordinates costs
about ``k log k`` darts plus one per unit of weight, rather than ``k`` hashes per element.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratingflow.llm.batches import (
    TokenizedTexts,
    hash_strings,
    positions_within_groups,
    splitmix64,
    window_hashes,
)

_NO_DART = np.iinfo(np.uint64).max
_RANK_FRACTION_BITS = np.uint64(40)
# Inverse CDF table mapping 16 hash bits to the Poisson(1) dart count of a unit-area region.
_DARTS_PER_REGION = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


@dataclass(frozen=True)
class WeightedSets:
    """Integer-weighted sets, stored as one strip of the plane per element and unit of weight.

    ``strips`` holds the strip hashes, grouped by set, and ``sizes`` the total weight of each set.
    The number of strips two sets share is the sum of their element-wise minimum weights.
    """

    strips: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_occurrences(
        cls, elements: np.ndarray, set_ids: np.ndarray, num_sets: int
    ) -> WeightedSets:
        """Weight each hashed element by its number of occurrences in its set."""
        order = np.argsort(elements)
        order = order[
            np.argsort(
                set_ids[order].astype(np.min_scalar_type(num_sets)), kind="stable"
            )
        ]
        elements = elements[order]
        set_ids = set_ids[order]
        is_first = np.r_[
            True, (elements[1:] != elements[:-1]) | (set_ids[1:] != set_ids[:-1])
        ]
        weights = np.diff(np.r_[np.flatnonzero(is_first), len(elements)])
        strips = splitmix64(
            splitmix64(elements) + positions_within_groups(weights).astype(np.uint64)
        )
        return cls(strips, np.bincount(set_ids, minlength=num_sets))

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_words: int) -> WeightedSets:
        """Count lowercased word shingles per text. Short or empty texts are padded to a shingle."""
        words = TokenizedTexts.of(texts)
        hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
        lengths = np.maximum(words.counts, shingle_words)
        text_ids = np.repeat(np.arange(len(texts)), lengths)
        padded = np.zeros(len(text_ids), np.uint64)
        padded[positions_within_groups(lengths) < words.counts[text_ids]] = hashes
        starts, shingles = window_hashes(padded, text_ids, shingle_words)
        return cls.of_occurrences(shingles, text_ids[starts], len(texts))


def compute_dart_signatures(sets: WeightedSets, length: int, seed: int) -> np.ndarray:
    """Return one signature per set, holding the minimum dart rank for ``length`` coordinates.

    Darts are generated in rank order, whole regions at a time, until every coordinate is filled.
    Later darts can't lower a minimum, so the signature doesn't depend on how many were generated.
    """
    signatures = np.full((len(sets.sizes), length), _NO_DART)
    set_ids = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    strips = splitmix64(sets.strips ^ np.uint64(seed))
    darts_per_iteration = length * (math.log(length) + 1)
    ranks_per_iteration = np.ceil(
        darts_per_iteration / np.maximum(sets.sizes, 1)
    ).astype(np.int64)
    iteration = 0
    while len(strips):
        steps = ranks_per_iteration[set_ids]
        ranks = (
            positions_within_groups(steps) + np.repeat(iteration * steps, steps)
        ).astype(np.uint64)
        regions = splitmix64(np.repeat(strips, steps) + ranks)
        _update_signatures(signatures, regions, ranks, np.repeat(set_ids, steps))
        is_incomplete = (signatures == _NO_DART).any(axis=1)[set_ids]
        strips = strips[is_incomplete]
        set_ids = set_ids[is_incomplete]
        iteration = iteration + 1
    return signatures


def _update_signatures(
    signatures: np.ndarray, regions: np.ndarray, ranks: np.ndarray, set_ids: np.ndarray
):
    """Update ``signatures`` in place from the regions' darts, keeping each coordinate's minimum."""
    length = signatures.shape[1]
    dart_counts = _DARTS_PER_REGION[regions.astype(np.uint16)]
    for dart_index in range(dart_counts.max()):
        active = np.flatnonzero(dart_counts > dart_index)
        darts = splitmix64(regions[active] + np.uint64(dart_index))
        coordinates = (darts & np.uint64(0xFFFFFF)).astype(np.int64) * length >> 24
        dart_ranks = ranks[active] << _RANK_FRACTION_BITS | darts >> np.uint64(24)
        np.minimum.at(
            signatures.reshape(-1), set_ids[active] * length + coordinates, dart_ranks
        )


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Keys match only for equal values in the same band."""
    bands = signatures.reshape(len(signatures), num_bands, -1)
    keys = splitmix64(np.arange(num_bands, dtype=np.uint64))
    for row in range(bands.shape[2]):
        keys = splitmix64(keys ^ bands[:, :, row])
    return keys.view(np.int64)
