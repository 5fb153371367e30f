"""Tests that block-based boosting for large training sets produces the same models as MLlib."""

from dataclasses import replace

import pytest
from pyspark.ml.regression import GBTRegressor

from ratingflow.models import block_boosting, boosted_trees
from ratingflow.models.binned_rows import BinnedRows
from ratingflow.models.boosted_trees import (
    ModelInputs,
    RatingModel,
    TrainingSet,
    fit_rating_model,
)
from ratingflow.models.experiments import HoldOutEvaluator, ablate_feature_groups
from ratingflow.models.settings import QUICK_SETTINGS
from ratingflow.operators.features import FEATURES
from tests.support import assert_same_rows

SMALL_MODEL_SETTINGS = replace(
    QUICK_SETTINGS, tree_count=3, max_depth=3, min_leaf_rows=20, partitions=2
)


def make_synthetic_rows(spark, row_count):
    """Generate low-cardinality, high-cardinality, nullable, zero-inflated and constant features."""
    templates = (
        "pmod(hash(id, {}), 9)",
        "hash(id, {}) / 1e9",
        "nullif(pmod(hash(id, {}), 5), 2)",
        "greatest(pmod(hash(id, {}), 900) - 400, 0)",
    )
    features = [
        f"{templates[i % 4].format(i)} AS {name}"
        for i, name in enumerate(FEATURES[:-1])
    ]
    signal = "b_stars / 4 + sin(u_average_stars) + nvl(b_is_open, 6) / 5 + u_vote_count / 400"
    return spark.range(row_count, numPartitions=2).selectExpr(
        "id AS rating_id",
        *features,
        f"7 AS {FEATURES[-1]}",
        f"{signal} + hash(id) / 2e9 AS stars",
    )


@pytest.fixture
def in_blocks(monkeypatch):
    """Provide a function that forces block training and returns a ``BinnedRows.store`` call log."""

    def force_block_training():
        store_calls, original_store = [], BinnedRows.store
        monkeypatch.setattr(boosted_trees, "LARGE_FIT_ROWS", 0)
        monkeypatch.setattr(
            GBTRegressor, "fit", lambda *_: pytest.fail("fitted row by row")
        )
        monkeypatch.setattr(
            BinnedRows,
            "store",
            lambda *args: store_calls.append(1) or original_store(*args),
        )
        return store_calls

    return force_block_training


@pytest.mark.parametrize(
    "row_count, changes",
    [
        (900, {"row_fraction": 1.0, "min_leaf_rows": 150, "min_split_gain": 10.0}),
        (12_000, {"feature_fraction": 0.5, "max_depth": 5, "max_bins": 16, "seed": 7}),
        (130_000, {}),
    ],
)
def test_block_training_matches_mllib(spark, in_blocks, tmp_path, row_count, changes):
    settings = replace(SMALL_MODEL_SETTINGS, **changes)
    test_df = make_synthetic_rows(spark, 2_000)
    training_set = TrainingSet.store(
        make_synthetic_rows(spark, row_count), settings.partitions
    )
    mllib_model = fit_rating_model(training_set, settings)
    in_blocks()
    fit_rating_model(training_set, settings).save(spark, str(tmp_path))
    model = RatingModel.load(spark, str(tmp_path))
    assert_same_rows(model.predict(test_df), mllib_model.predict(test_df))
    assert model.importances() == pytest.approx(mllib_model.importances())
    assert model.rmse_by_tree_count(test_df) == pytest.approx(
        mllib_model.rmse_by_tree_count(test_df)
    )


def test_lineage_truncation_preserves_residuals_and_releases_cache(
    spark, in_blocks, monkeypatch
):
    df = make_synthetic_rows(spark, 900)
    training_set = TrainingSet.store(df, 2)
    expected_df = fit_rating_model(training_set, SMALL_MODEL_SETTINGS).predict(df)
    in_blocks()
    monkeypatch.setattr(block_boosting, "_TREES_PER_LINEAGE", 2)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert_same_rows(
        fit_rating_model(training_set, SMALL_MODEL_SETTINGS).predict(df), expected_df
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_constant_features_predict_the_mean(spark, in_blocks):
    in_blocks()
    df = spark.range(3).selectExpr(
        "7 AS constant", "int(null) AS gap", "id + 1 AS stars"
    )
    settings = replace(SMALL_MODEL_SETTINGS, row_fraction=1.0, partitions=6)
    model = fit_rating_model(df, settings, ModelInputs(("constant", "gap")))
    assert [row.prediction for row in model.predict(df).collect()] == [2, 2, 2]


def test_rejects_null_labels(spark, in_blocks):
    in_blocks()
    df = spark.range(9).selectExpr("id", "double(nullif(id, 4)) AS stars")
    with pytest.raises(Exception, match="must be a finite number"):
        fit_rating_model(df, SMALL_MODEL_SETTINGS, ModelInputs(("id",)))


def test_row_subsampling_matches_mllib_beyond_first_bitmask_word(spark, in_blocks):
    settings = replace(SMALL_MODEL_SETTINGS, tree_count=34, max_depth=1)
    training_set = TrainingSet.store(make_synthetic_rows(spark, 900), 1)
    expected_df = fit_rating_model(training_set, settings).predict(training_set.rows)
    in_blocks()
    assert_same_rows(
        fit_rating_model(training_set, settings).predict(training_set.rows), expected_df
    )


def test_ablation_bins_training_rows_once(spark, in_blocks):
    df = make_synthetic_rows(spark, 900)
    evaluator = HoldOutEvaluator(df, df, replace(SMALL_MODEL_SETTINGS, tree_count=2))
    expected = ablate_feature_groups(evaluator).collect()
    store_calls = in_blocks()
    assert_same_rows(ablate_feature_groups(evaluator), expected)
    assert len(store_calls) == 1
