"""Error metrics and score blending for predicted ratings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report labels for the one-star-wide absolute error buckets, in ascending order.
ERROR_BUCKETS = (">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4")

# Default weight of the tree model when blended with a collaborative filtering model.
TREE_WEIGHT = 0.8


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null.

    Spark orders NaN above infinity, so two comparisons suffice and allow predicate pushdown.
    """
    return (value > -math.inf) & (value < math.inf)


def absolute_error(prediction: Column, label: Column) -> Column:
    return F.abs(prediction - label)


def squared_error(prediction: Column, label: Column) -> Column:
    error = prediction - label
    return error * error


def rmse(prediction: Column, label: Column) -> Column:
    """Return the root mean squared error aggregate, ignoring rows where either value is null."""
    return F.sqrt(F.avg(squared_error(prediction, label)))


def error_bucket(prediction: Column, label: Column) -> Column:
    """Return the ``ERROR_BUCKETS`` index of the absolute error, or null if it isn't finite."""
    error = absolute_error(prediction, label)
    return F.when(
        is_finite(error), F.least(error, F.lit(len(ERROR_BUCKETS) - 1)).cast("int")
    )


def bucket_counts(prediction: Column, label: Column) -> list[Column]:
    """Return aggregates n_0 to n_4 that count the rows in each error bucket."""
    bucket = error_bucket(prediction, label)
    return [
        F.count_if(bucket == index).alias(f"n_{index}")
        for index in range(len(ERROR_BUCKETS))
    ]


def blend_scores(tree_score: Column, cf_score: Column, tree_weight: float) -> Column:
    """Return the weighted average of the tree and collaborative filtering scores.

    Falls back to ``tree_score`` if ``cf_score`` is null or non-finite. Returns null if
    ``tree_score`` is null or non-finite.
    """
    if not 0 <= tree_weight <= 1:
        raise ValueError(f"tree_weight must lie between 0 and 1, not {tree_weight}")
    blended = tree_weight * tree_score + (1 - tree_weight) * cf_score
    return F.when(
        is_finite(tree_score),
        F.when(is_finite(cf_score), blended).otherwise(tree_score),
    )
