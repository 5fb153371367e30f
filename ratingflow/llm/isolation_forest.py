"""An isolation forest (Liu, Ting and Zhou, ICDM 2008) over a column of feature arrays.

Random splits isolate anomalies in few steps. As in the paper, each tree is built from its own small
subsample. Leaf sizes are then counted over the full dataset.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.ordering import sample_by_hash


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters. At most ``trees * rows_per_tree`` rows are collected to build the trees.

    Split thresholds are drawn from a range at least ``least_span`` wide, centred on the node's
    values. Much smaller differences are rarely split on, so they don't make a point an anomaly.
    """

    trees: int = 100
    rows_per_tree: int = 256
    least_span: float = 0.0
    seed: int = 42


@dataclass(frozen=True)
class IsolationForest:
    """Trees stored as [tree, node] arrays. The children of node ``n`` are ``2n`` and ``2n + 1``.

    Leaves have feature index -1, and ``path_lengths`` holds the path length for each leaf's points.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    rows_per_tree: int

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point (rows) in each tree (columns)."""
        num_trees, num_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.ones((len(points), num_trees), np.int64)
        for _ in range(num_nodes.bit_length() - 2):
            feature = self.features[tree_ids, nodes]
            go_right = (
                np.take_along_axis(points, feature, axis=1) > self.cuts[tree_ids, nodes]
            )
            nodes = np.where(feature < 0, nodes, 2 * nodes + go_right)
        return nodes

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, near 1 for outliers."""
        lengths = self.path_lengths[np.arange(len(self.features)), self.leaves(points)]
        return 0.5 ** (lengths.mean(axis=1) / _mean_path_length(self.rows_per_tree))

    def score_column(self, features: Column) -> Column:
        return F.arrow_udf(
            lambda vectors: pa.array(self.scores(_to_matrix(vectors))), "double"
        )(features)


def fit_isolation_forest(
    df: DataFrame,
    features: Column,
    key: str,
    settings: ForestSettings = ForestSettings(),
) -> IsolationForest:
    """Fit on the non-null ``features`` of a materialized table, sampling by a hash of ``key``."""
    points = df.select(F.xxhash64(F.lit(settings.seed), key), features).toDF(
        "draw", "point"
    )
    sample_size = settings.trees * settings.rows_per_tree
    sample = sample_by_hash(points, F.col("draw"), sample_size, df.count())
    forest = _build_random_trees(
        _to_matrix(sample.toArrow()["point"].combine_chunks()), settings
    )
    num_trees, num_nodes = forest.features.shape

    def count_leaf_rows(batches):
        counts = np.zeros(num_trees * num_nodes, np.int64)
        for batch in batches:
            leaves = (
                forest.leaves(_to_matrix(batch["point"]))
                + np.arange(num_trees) * num_nodes
            )
            counts += np.bincount(leaves.ravel(), minlength=len(counts))
        yield pa.record_batch(
            {"leaf": np.flatnonzero(counts), "rows": counts[counts > 0]}
        )

    leaf_counts = points.select("point").mapInArrow(
        count_leaf_rows, "leaf long, rows long"
    )
    leaf_counts = leaf_counts.groupBy("leaf").agg(F.sum("rows").alias("rows")).toArrow()
    leaf_sizes = np.zeros((num_trees, num_nodes))
    leaf_sizes.flat[leaf_counts["leaf"].to_numpy()] = leaf_counts["rows"].to_numpy()
    leaf_sizes *= forest.rows_per_tree / max(leaf_sizes[0].sum(), 1)
    return replace(
        forest, path_lengths=forest.path_lengths + _mean_path_length(leaf_sizes)
    )


def _build_random_trees(
    sample: np.ndarray, settings: ForestSettings
) -> IsolationForest:
    """Build the trees, using each node's depth as its path length."""
    rng = np.random.default_rng(settings.seed)
    subsample_size = min(settings.rows_per_tree, len(sample))
    num_nodes = 2 << math.ceil(math.log2(max(subsample_size, 2)))
    features = np.full((settings.trees, num_nodes), -1)
    thresholds = np.zeros(features.shape)
    for tree in range(settings.trees):
        stack = [(1, sample[rng.choice(len(sample), subsample_size, replace=False)])]
        while stack:
            node, points = stack.pop()
            if len(points) < 2 or 2 * node >= num_nodes:
                continue
            low, high = points.min(axis=0), points.max(axis=0)
            if len(candidate_features := np.flatnonzero(high > low)):
                feature = features[tree, node] = rng.choice(candidate_features)
                span = max(high[feature] - low[feature], settings.least_span)
                midpoint = (low[feature] + high[feature]) / 2
                threshold = thresholds[tree, node] = midpoint + span * rng.uniform(
                    -0.5, 0.5
                )
                go_right = points[:, feature] > threshold
                stack += [
                    (2 * node, points[~go_right]),
                    (2 * node + 1, points[go_right]),
                ]
    depths = np.floor(np.log2(np.maximum(np.arange(num_nodes), 1)))
    return IsolationForest(
        features,
        thresholds,
        np.tile(depths, (settings.trees, 1)),
        max(subsample_size, 2),
    )


def _mean_path_length(num_points):
    """Return the expected number of further random splits to isolate one of ``num_points``."""
    n = np.maximum(num_points, 2)
    estimate = 2 * (np.log(n - 0.5) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(num_points > 2, estimate, np.maximum(num_points - 1, 0))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1 if len(vectors) else 0)
