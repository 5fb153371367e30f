"""Histogram-based gradient boosting on binned blocks, for data too large to process row by row.

Each tree level runs one Spark job that aggregates residuals by node, feature and bin. Only the
smaller of two siblings is aggregated; the other is derived by histogram subtraction from the
parent. The driver collects the histograms, whose size is independent of the row count, and selects
splits using the same rules as ``GBTRegressor``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from operator import add
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Row, SparkSession

from ratingflow.models.binned_rows import BinnedRows

# Histogram size doubles with each level, and bin indices must fit in a byte with headroom.
MAX_DEPTH = 10
MAX_BINS = 128

_TREES_PER_LINEAGE = 32
_HISTOGRAMS_PER_MERGE = 32
_GAIN_TOLERANCE = 1e-13

# Pickle this module by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Node(NamedTuple):
    """A tree node. ``moments`` holds the count, sum and sum of squares of its training targets.

    ``feature`` is None for leaves. At internal nodes, rows go left if their bin index for that
    feature is at most ``last_bin``.
    """

    moments: tuple[float, float, float]
    feature: int | None = None
    last_bin: int = 0
    gain: float = -1.0

    @property
    def mean(self) -> float:
        return self.moments[1] / max(self.moments[0], 1)


# Nodes keyed by id: the root is 1, and the children of node n are 2n and 2n + 1.
Tree = dict[int, Node]


class _Block(NamedTuple):
    bins: np.ndarray
    draws: np.ndarray
    residuals: np.ndarray


def variance(moments: Sequence) -> np.ndarray:
    count, total, sum_squares = moments
    count = np.maximum(count, 1)
    return (sum_squares - total * total / count) / count


def fit_boosted_trees(rows: BinnedRows, parameters: Mapping[str, Any]) -> list[Tree]:
    """Fit gradient-boosted trees using the given ``GBTRegressor`` parameters.

    The first tree is fitted to the labels and has weight 1. Later trees fit twice the residual.
    """
    base_blocks = rows.table.rdd.map(_decode_block)
    bin_count = max(1, *map(len, rows.thresholds)) + 1
    weights = [1.0] + [parameters["stepSize"]] * (parameters["maxIter"] - 1)
    trees, cached_rdds = [], []
    try:
        for index in range(parameters["maxIter"]):
            steps = list(zip(trees, weights))
            # Periodically recompute residuals from the base blocks to keep the lineage short.
            if index % _TREES_PER_LINEAGE:
                blocks = cached_rdds[-1].map(partial(_update_residuals, steps[-1:]))
            else:
                blocks = base_blocks.map(partial(_update_residuals, steps))
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            compute_histograms = partial(
                _aggregate_histograms, blocks, index, (len(rows.thresholds), bin_count)
            )
            feature_subsets = _sample_feature_subsets(
                rows.table.sparkSession, len(rows.thresholds), parameters, index
            )
            trees.append(_grow_tree(compute_histograms, feature_subsets, parameters))
            if index:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return trees


def _grow_tree(
    compute_histograms: Callable[[Tree, Sequence[int]], np.ndarray],
    feature_subsets: Iterator[list[int]],
    parameters: Mapping[str, Any],
) -> Tree:
    (root_histogram,) = compute_histograms({1: Node((0, 0, 0))}, [1])
    tree = {1: Node(tuple(root_histogram[:, 0].sum(axis=1).tolist()))}
    level_histograms = {1: root_histogram}
    for depth in range(1, parameters["maxDepth"] + 1):
        child_pairs = []
        for node_id, histogram in level_histograms.items():
            if split := _find_best_split(histogram, next(feature_subsets), parameters):
                tree[node_id], tree[2 * node_id], tree[2 * node_id + 1] = split
                child_pairs.append((2 * node_id, 2 * node_id + 1))
        if not child_pairs or depth == parameters["maxDepth"]:
            break
        smaller_children = [
            min(pair, key=lambda child: tree[child].moments[0]) for pair in child_pairs
        ]
        child_histograms = dict(
            zip(smaller_children, compute_histograms(tree, smaller_children))
        )
        for child in smaller_children:
            sibling_histogram = level_histograms[child // 2] - child_histograms[child]
            child_histograms[child ^ 1] = np.where(
                sibling_histogram[0] > 0, sibling_histogram, 0
            )
        # Nodes sample features in reverse creation order. Pure (zero-variance) nodes are skipped.
        level_histograms = {
            child: child_histograms[child]
            for pair in reversed(child_pairs)
            for child in reversed(pair)
            if abs(variance(tree[child].moments)) >= np.finfo(float).eps
        }
    return tree


def _find_best_split(
    histogram: np.ndarray, features: list[int], parameters: Mapping[str, Any]
) -> tuple[Node, Node, Node] | None:
    """Return (parent, left, right) for the best valid split, or None. Ties go to the first one."""
    cumulative = histogram[:, features].cumsum(axis=2)
    left = cumulative[:, :, :-1]
    parent = cumulative[:, :, -1:]
    right = parent - left
    count = np.maximum(parent[0], 1)
    gains = (
        variance(parent)
        - left[0] / count * variance(left)
        - right[0] / count * variance(right)
    )
    has_min_instances = (
        np.minimum(left[0], right[0]) >= parameters["minInstancesPerNode"]
    )
    gains = np.where(
        has_min_instances & (gains >= parameters["minInfoGain"]), gains, -np.inf
    )
    if gains.max() <= 0:
        return None
    feature_pos, last_bin = np.argwhere(gains >= gains.max() - _GAIN_TOLERANCE)[
        0
    ].tolist()
    children = (
        Node(tuple(side[:, feature_pos, last_bin].tolist())) for side in (left, right)
    )
    moments = tuple(parent[:, feature_pos, 0].tolist())
    return (
        Node(
            moments,
            features[feature_pos],
            last_bin,
            float(gains[feature_pos, last_bin]),
        ),
        *children,
    )


def _sample_feature_subsets(
    spark: SparkSession, feature_count: int, parameters: Mapping[str, Any], index: int
) -> Iterator[list[int]]:
    """Yield the candidate features for each successive node of a tree, by reservoir sampling."""
    subset_size = math.ceil(float(parameters["featureSubsetStrategy"]) * feature_count)
    seed_rng = spark._jvm.java.util.Random(parameters["seed"] + index)
    rng_class = spark._jvm.org.apache.spark.util.random.XORShiftRandom
    while True:
        reservoir = list(range(subset_size))
        if subset_size < feature_count:
            rng = rng_class(seed_rng.nextLong())
            for feature in range(subset_size, feature_count):
                if (
                    replacement_index := int(rng.nextDouble() * (feature + 1))
                ) < subset_size:
                    reservoir[replacement_index] = feature
        yield reservoir


def _aggregate_histograms(
    blocks: RDD, index: int, shape: tuple[int, int], tree: Tree, leaves: Sequence[int]
) -> np.ndarray:
    """Aggregate the targets of tree ``index`` over all blocks by leaf, moment, feature and bin."""
    leaf_positions = {leaf: position for position, leaf in enumerate(leaves)}

    def aggregate_partition(partition: Iterator[_Block]) -> Iterator[np.ndarray]:
        histograms = np.zeros((3, shape[0], len(leaf_positions) * shape[1]))
        for block in partition:
            sample_mask = np.unpackbits(
                block.draws[index], count=len(block.residuals)
            ).view(bool)
            rows_by_leaf = {
                leaf_positions[leaf]: np.flatnonzero(leaf_mask)
                for leaf, leaf_mask in _group_rows_by_leaf(
                    tree, block.bins, sample_mask
                )
                if leaf in leaf_positions
            }
            row_indices = np.concatenate(list(rows_by_leaf.values()))
            leaf_offsets = (
                np.repeat(list(rows_by_leaf), list(map(len, rows_by_leaf.values())))
                * shape[1]
            )
            targets = block.residuals.take(row_indices) * (2 if index else 1)
            moment_weights = None, targets, targets * targets
            for feature, bins in enumerate(block.bins):
                flat_indices = leaf_offsets + bins.take(row_indices)
                for moment, weights in enumerate(moment_weights):
                    histograms[moment, feature] += np.bincount(
                        flat_indices, weights, histograms.shape[2]
                    )
        yield histograms

    reduce_depth = max(
        1, math.ceil(math.log(blocks.getNumPartitions(), _HISTOGRAMS_PER_MERGE))
    )
    merged_histograms = blocks.mapPartitions(aggregate_partition).treeReduce(
        add, reduce_depth
    )
    return merged_histograms.reshape(
        3, shape[0], len(leaf_positions), shape[1]
    ).transpose(2, 0, 1, 3)


def _decode_block(block: Row) -> _Block:
    bins, sample_masks = (
        np.stack([np.frombuffer(buffer, np.uint8) for buffer in buffers])
        for buffers in (block.bins, block.draws)
    )
    return _Block(bins, sample_masks, np.frombuffer(block.stars))


def _update_residuals(steps: Sequence[tuple[Tree, float]], block: _Block) -> _Block:
    """Return a new block with the trees' weighted predictions subtracted from the residuals."""
    residuals = block.residuals.copy()
    for tree, weight in steps:
        for leaf, leaf_mask in _group_rows_by_leaf(
            tree, block.bins, np.ones(len(residuals), bool)
        ):
            residuals[np.flatnonzero(leaf_mask)] -= weight * tree[leaf].mean
    return block._replace(residuals=residuals)


def _group_rows_by_leaf(
    tree: Tree, bins: np.ndarray, row_mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf's node id and a boolean mask of the rows in ``row_mask`` that reach it."""
    stack = [(1, row_mask)]
    while stack:
        node_id, node_mask = stack.pop()
        node = tree[node_id]
        if node.feature is None:
            yield node_id, node_mask
        else:
            left_mask = node_mask & (bins[node.feature] <= node.last_bin)
            stack += (2 * node_id, left_mask), (2 * node_id + 1, node_mask ^ left_mask)
