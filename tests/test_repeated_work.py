"""Tests that work shared across model fits is not recomputed."""

from dataclasses import replace

import pytest

from ratingflow.models.experiments import HoldOutEvaluator, select_features_greedily
from ratingflow.models.settings import QUICK_SETTINGS
from ratingflow.operators.features import FEATURES

STUMP_CONFIG = replace(
    QUICK_SETTINGS, tree_count=1, max_depth=1, min_leaf_rows=5, partitions=1
)


@pytest.fixture
def rows(spark):
    feature_exprs = (
        f"pmod(hash(id, {i}), 9) AS {name}" for i, name in enumerate(FEATURES)
    )
    return spark.range(300, numPartitions=1).selectExpr(
        "id AS rating_id",
        *feature_exprs,
        "1 + (b_stars + u_fans + u_average_stars) / 6 AS stars",
    )


@pytest.fixture
def calls_of(monkeypatch):
    """Provide a helper that spies on a method and returns a list recording each subsequent call."""

    def spy(target, name):
        calls, original = [], getattr(target, name)
        monkeypatch.setattr(
            target, name, lambda *args: calls.append(name) or original(*args)
        )
        return calls

    return spy


def test_feature_selection_does_not_recount_rows(rows, calls_of):
    evaluator = HoldOutEvaluator(rows, rows, STUMP_CONFIG)
    count_calls = calls_of(type(rows), "count")
    select_features_greedily(evaluator, FEATURES[:-1])
    assert not count_calls
    assert evaluator.training.row_count == 300
