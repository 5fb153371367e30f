"""Test model training jobs for one valid prediction per pair and accuracy on held-out labels."""

from dataclasses import replace
from inspect import signature

import numpy as np
import pytest
from ratingflow.models.boosted_trees import RatingModel
from ratingflow.models.settings import QUICK_SETTINGS
from ratingflow.plans import (
    ab_testing,
    archived_files,
    archived_files_sql,
    collaborative,
    rating_statistics_sql,
    serving_log,
)
from tests.support import assert_same_rows, load, root_mean_square, run_sql_to_pandas

SMALL_ENSEMBLE_CONFIG = replace(
    QUICK_SETTINGS, tree_count=2, max_depth=3, min_leaf_rows=10
)


def load_validated_predictions(predictions_df, tables_dir):
    """Assert dataset-independent invariants and return the predictions with their labels."""
    ratings = load(tables_dir, "ratings")
    pairs = load(tables_dir, "score_pairs").set_index("pair_id").sort_index()
    scored = predictions_df.toPandas().set_index("pair_id").sort_index()
    assert scored[["user_id", "business_id"]].equals(pairs[["user_id", "business_id"]])

    is_warm = pairs.user_id.isin(ratings.user_id) & pairs.business_id.isin(
        ratings.business_id
    )
    history = run_sql_to_pandas(
        rating_statistics_sql.PAIR_STATS_AS_OF, tables_dir
    ).set_index("pair_id")
    expected_columns = {
        "is_warm": is_warm,
        "cold_user": ~pairs.user_id.isin(load(tables_dir, "user_profiles").user_id),
        "cold_business": ~pairs.business_id.isin(
            load(tables_dir, "businesses").business_id
        ),
        "u_rating_count": pairs.user_id.map(ratings.user_id.value_counts()).fillna(0),
        "b_rating_count": pairs.business_id.map(
            ratings.business_id.value_counts()
        ).fillna(0),
        "u_prior_count": history.u_prior_count.sort_index(),
        "b_prior_count": history.b_prior_count.sort_index(),
    }
    for name in expected_columns.keys() & set(scored):
        assert (scored[name] == expected_columns[name]).all(), name
    if "cf_prediction" in scored:
        assert (scored.cf_prediction.notna() == is_warm).all()
        blended = 0.8 * scored.tree_prediction + 0.2 * scored.cf_prediction
        assert np.allclose(scored.prediction, blended.fillna(scored.tree_prediction))
    if "cluster_rows" in scored:
        sizes = scored[["cluster_id", "cluster_rows"]].drop_duplicates()
        assert sorted(sizes.cluster_id) == [
            0,
            1,
            2,
            3,
        ] and sizes.cluster_rows.sum() == len(ratings)
    if "u_prior_count" not in scored:
        assert (
            scored.groupby(["user_id", "business_id"]).prediction.nunique().max() == 1
        )
    return scored.assign(stars=pairs.stars, is_warm=is_warm)


def assert_prediction_coverage(job, scored):
    only_warm = job is collaborative.matrix_factorization_predictions
    assert (np.isfinite(scored.prediction) == (scored.is_warm | (not only_warm))).all()


def test_all_models_beat_mean_baseline_on_same_pairs(spark, sample_tables):
    reports = collaborative.compare_models(
        spark, sample_tables, QUICK_SETTINGS
    ).toPandas()
    ratings = load(sample_tables, "ratings")
    pairs = load(sample_tables, "score_pairs").dropna(subset="stars")
    is_warm = pairs.user_id.isin(ratings.user_id) & pairs.business_id.isin(
        ratings.business_id
    )
    for pair_set, labels in (("all", pairs.stars), ("warm", pairs.stars[is_warm])):
        report = reports[reports.pair_set == pair_set].set_index("model")
        baseline_rmse = root_mean_square(labels - ratings.stars.mean())
        assert set(zip(report.scored_count, report.skipped_count)) == {(len(labels), 0)}
        assert report.rmse["mean"] == pytest.approx(baseline_rmse)
        assert len(report) == 6 and (report.rmse.drop("mean") < baseline_rmse).all()


def test_ab_test_has_stable_arm_assignment_and_complete_readout(
    spark, small_tables, tmp_path
):
    first, second = (
        load_validated_predictions(
            ab_testing.ab_test_scoring(
                spark, small_tables, str(tmp_path), SMALL_ENSEMBLE_CONFIG
            ),
            small_tables,
        )
        for _ in range(2)
    )
    assert first.arm.equals(second.arm) and np.allclose(
        first.prediction, second.prediction
    )
    arms = first[["user_id", "arm"]].drop_duplicates()
    assert arms.user_id.is_unique and 0.4 < (arms.arm == "candidate").mean() < 0.6
    for arm, feature_count in (("control", 4), ("candidate", 15)):
        saved_model = RatingModel.load(spark, f"{tmp_path}/models/{arm}")
        assert len(saved_model.inputs.features) == feature_count
    assert None not in serving_log.ab_test_readout(spark, str(tmp_path)).first()


def test_predict_and_validate_from_files(spark, sample_tables):
    rows = run_sql_to_pandas(
        archived_files_sql.FEATURE_TABLES_FROM_FILES, sample_tables
    )
    pairs = rows[rows.feed == "pairs"]
    keys = ["user_id", "business_id"]
    scored = archived_files.predict_ratings_from_files(
        spark, sample_tables, settings=QUICK_SETTINGS
    )
    scored = scored.toPandas()
    assert_same_rows(scored[keys].values, pairs[keys].values)

    labelled = pairs.dropna(subset="stars").join(
        scored.groupby(keys).prediction.mean(), on=keys
    )
    baseline_rmse = root_mean_square(
        labelled.stars - rows.stars[rows.feed == "train"].mean()
    )
    rmse = root_mean_square(labelled.prediction - labelled.stars)
    assert 0.6 < rmse / baseline_rmse < 0.9

    report = archived_files.validate_model_from_files(
        spark, sample_tables, None, QUICK_SETTINGS
    ).toPandas()
    assert len(report) == 5 and report.n.sum() == len(labelled)
    assert set(report.pair_count) == {len(labelled)}
    assert report.baseline_rmse.tolist() == pytest.approx([baseline_rmse] * 5)
    assert report.rmse.tolist() == pytest.approx([rmse] * 5, rel=0.02)
