"""Tests for the rating model: hyperparameters, missing value handling and persistence."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ratingflow.models.boosted_trees import (
    ModelInputs,
    RatingModel,
    TrainingSet,
    fit_rating_model,
)
from ratingflow.models.settings import QUICK_SETTINGS, TUNED_SETTINGS
from tests.support import assert_same_rows, session_settings

SMALL_MODEL_SETTINGS = replace(QUICK_SETTINGS, tree_count=2, min_leaf_rows=5)
INPUTS = ModelInputs(("constant", "count"))


@pytest.fixture(scope="module")
def rows(spark):
    """Build training data where null, negative, zero and positive counts have distinct labels."""
    cases = [(7, None, 5.0), (7, -1, 2.0), (7, 0, 1.0), (7, 1, 3.0)]
    return spark.createDataFrame(cases * 50, "constant int, count int, stars double")


@pytest.fixture(scope="module")
def model(rows):
    return fit_rating_model(rows, SMALL_MODEL_SETTINGS, INPUTS)


def test_tuned_settings_map_to_estimator_params():
    assert TUNED_SETTINGS.learner_parameters(training_rows=120_000) == {
        "lossType": "squared",
        "maxIter": 400,
        "maxDepth": 20,
        "stepSize": pytest.approx(0.01 * 119.5 / 130),
        "minInstancesPerNode": 120,
        "subsamplingRate": 0.8,
        "featureSubsetStrategy": "0.5",
        "minInfoGain": pytest.approx(1e-5),
        "seed": 42,
        "maxBins": 64,
    }


def test_distinguishes_nulls_from_numeric_values(model, rows):
    scored_df = model.predict(rows)
    assert scored_df.columns == [*rows.columns, "prediction"]
    assert (
        scored_df.where(F.abs(F.col("prediction") - F.col("stars")) < 1e-9).count()
        == 200
    )


def test_constant_feature_has_zero_importance(model):
    assert model.importances() == {"constant": 0, "count": pytest.approx(1)}


def test_reloaded_model_predictions_match_regardless_of_column_order(
    spark, model, rows, tmp_path
):
    for _ in range(2):
        model.save(spark, str(tmp_path))
    loaded = RatingModel.load(spark, str(tmp_path))
    assert (loaded.inputs, loaded.settings) == (INPUTS, SMALL_MODEL_SETTINGS)
    scored_df = loaded.predict(rows.select("count", "constant")).select(
        "count", "prediction"
    )
    assert (
        scored_df.collect()
        == model.predict(rows).select("count", "prediction").collect()
    )


def test_save_does_not_overwrite_unrelated_files(spark, model, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_single_split_separates_any_subset_of_categories(spark):
    df = spark.range(400).selectExpr(
        "id % 4 AS label", "double(1 + id % 2 * 4) AS stars"
    )
    stump_settings = replace(SMALL_MODEL_SETTINGS, tree_count=1, max_depth=1)
    scored_df = fit_rating_model(
        df, stump_settings, ModelInputs(()).plus(label=4)
    ).predict(df)
    assert scored_df.where("prediction <> stars").isEmpty()


def test_rejects_empty_training_set(rows):
    with pytest.raises(ValueError, match="no training rows"):
        fit_rating_model(rows.where("false"), SMALL_MODEL_SETTINGS, INPUTS)


def make_noisy_rows(spark, num_partitions):
    df = spark.range(3_000, numPartitions=num_partitions)
    stars_expr = "id % 50 / 25 + hash(id) / 2e9 AS stars"
    return df.selectExpr("id % 7 AS constant", "id % 50 AS count", stars_expr)


def test_model_is_independent_of_partitioning_parallelism_and_row_order(spark):
    def fit_and_predict(df, parallelism):
        conf_keys = (
            "spark.sql.leafNodeDefaultParallelism",
            "spark.sql.shuffle.partitions",
        )
        conf = dict.fromkeys(conf_keys, parallelism)
        with session_settings(spark, conf):
            return (
                fit_rating_model(df, SMALL_MODEL_SETTINGS, INPUTS)
                .predict(make_noisy_rows(spark, 1))
                .collect()
            )

    reordered_df = make_noisy_rows(spark, 7).sortWithinPartitions("stars")
    assert_same_rows(
        fit_and_predict(make_noisy_rows(spark, 1), "2"),
        fit_and_predict(reordered_df, "4"),
    )


def test_duplicate_rows_are_preserved_and_evenly_partitioned(spark):
    stored_df = TrainingSet.store(
        spark.range(1_002).select(F.lit(4.0).alias("stars")), 4
    ).rows
    partition_sizes = stored_df.groupBy(F.spark_partition_id()).count().collect()
    assert sorted(size for _, size in partition_sizes) == [250, 250, 251, 251]


def test_early_stopping_limits_tree_count(spark):
    settings = replace(
        SMALL_MODEL_SETTINGS,
        tree_count=50,
        stopping_fraction=0.3,
        stopping_tolerance=0.01,
    )
    assert (
        fit_rating_model(make_noisy_rows(spark, 2), settings, INPUTS).trees.getNumTrees
        < 10
    )
