"""Feature and model selection experiments, evaluated by RMSE on held-out pairs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.scores import rmse
from ratingflow.models.boosted_trees import ModelInputs, TrainingSet, fit_rating_model
from ratingflow.models.settings import BoostingSettings
from ratingflow.operators.features import (
    BUSINESS_FEATURES,
    FEATURES,
    USER_FEATURES,
    FeatureStore,
)
from ratingflow.operators.joins import balanced_join, union_all
from ratingflow.workspace import run_concurrently, materialize

FEATURE_GROUPS = {
    "business_profile": BUSINESS_FEATURES[:5],
    "business_activity": BUSINESS_FEATURES[5:],
    "user_ratings": USER_FEATURES[:2],
    "user_social": USER_FEATURES[2:],
}
BASE_FEATURES = ("b_stars", "b_review_count", "u_review_count", "u_average_stars")


class HoldOutEvaluator:
    """Fits models on different feature subsets and evaluates them on labelled held-out pairs."""

    def __init__(
        self,
        training_df: DataFrame,
        validation_df: DataFrame,
        settings: BoostingSettings,
    ):
        self.spark = training_df.sparkSession
        self.settings = settings
        self.training = TrainingSet.store(
            training_df.select("stars", *FEATURES), settings.partitions
        )
        self.labelled = materialize(
            validation_df.dropna(subset="stars").select("stars", *FEATURES)
        )
        self.pair_count = self.labelled.count()

    def rmse(self, features: Sequence[str]) -> float | None:
        """Fit on ``features`` and return the validation RMSE, or None if no pair has a label."""
        if not self.pair_count:
            return None
        inputs = ModelInputs(tuple(name for name in FEATURES if name in features))
        scored_df = fit_rating_model(self.training, self.settings, inputs).predict(
            self.labelled
        )
        return scored_df.agg(rmse(F.col("prediction"), F.col("stars"))).first()[0]


def ablate_feature_groups(
    evaluator: HoldOutEvaluator, groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS
) -> DataFrame:
    """Compute the RMSE with each feature group omitted, setting ``keep_group`` if it increases."""
    trials = {
        group: [name for name in FEATURES if name not in omitted]
        for group, omitted in {"none": (), **groups}.items()
    }
    rmse_values = run_concurrently(evaluator.spark, evaluator.rmse, trials.values())
    rows = [
        (group, len(features), evaluator.pair_count, trial_rmse)
        for (group, features), trial_rmse in zip(trials.items(), rmse_values)
    ]
    schema = "omitted_group string, feature_count int, pair_count bigint, rmse double"
    return (
        evaluator.spark.createDataFrame(rows, schema)
        .withColumn("rmse_delta", F.col("rmse") - F.lit(rmse_values[0]))
        .withColumn("keep_group", F.coalesce(F.col("rmse_delta") > 0, F.lit(False)))
    )


def select_features_greedily(
    evaluator: HoldOutEvaluator, base_features: Sequence[str] = BASE_FEATURES
) -> DataFrame:
    """Add features to ``base_features`` one at a time, keeping any that lower the RMSE."""
    selected = list(base_features)
    best_rmse = evaluator.rmse(selected)
    rows = [(0, "base", len(selected), evaluator.pair_count, best_rmse, True)]
    for feature in (name for name in FEATURES if name not in base_features):
        trial_rmse = evaluator.rmse([*selected, feature])
        improved = trial_rmse is not None and trial_rmse < best_rmse
        rows.append(
            (
                len(rows),
                feature,
                len(selected) + 1,
                evaluator.pair_count,
                trial_rmse,
                improved,
            )
        )
        if improved:
            selected.append(feature)
            best_rmse = trial_rmse
    return evaluator.spark.createDataFrame(
        rows,
        "trial_no int, feature string, feature_count int, pair_count bigint, rmse double, "
        "is_kept boolean",
    )


def compute_learning_curve(
    evaluator: HoldOutEvaluator, tree_counts: Sequence[int]
) -> DataFrame:
    """Fit one model and return its training and validation RMSE at each tree count."""
    if not all(1 <= count <= evaluator.settings.tree_count for count in tree_counts):
        raise ValueError(
            f"tree counts must lie between 1 and {evaluator.settings.tree_count}"
        )
    model = fit_rating_model(evaluator.training, evaluator.settings)
    train_rmse = model.rmse_by_tree_count(evaluator.training.rows)
    validation_rmse = model.rmse_by_tree_count(evaluator.labelled)
    baseline_df = evaluator.labelled.withColumn("mean", evaluator.training.mean_stars())
    baseline_rmse = baseline_df.agg(rmse(F.col("mean"), F.col("stars"))).first()[0]
    rows = [
        (
            count,
            train_rmse[count - 1],
            validation_rmse[count - 1],
            evaluator.pair_count,
            baseline_rmse,
        )
        for count in tree_counts
    ]
    return evaluator.spark.createDataFrame(
        rows,
        "tree_count int, train_rmse double, validation_rmse double, pair_count bigint, "
        "baseline_rmse double",
    )


def compare_profile_sets(
    store: FeatureStore,
    ratings: DataFrame,
    pairs: DataFrame,
    settings: BoostingSettings,
) -> DataFrame:
    """Compare the RMSE using all business profiles against using only those of open businesses.

    Also report the RMSE for pairs with a closed business, whose profile the second trial excludes.
    """
    is_closed = ~F.col("b_is_open").eqNullSafe(1)
    status_df = store.businesses.select("business_id", is_closed.alias("is_closed"))
    labelled_df = balanced_join(pairs.dropna(subset="stars"), status_df, "business_id")
    profile_sets = {"all": store, "open_only": store.open_only()}

    def evaluate_profile_set(name: str) -> DataFrame:
        profiles = profile_sets[name]
        model = fit_rating_model(profiles.attach(ratings), settings)
        prediction = F.col("prediction")
        stars = F.col("stars")
        return model.predict(profiles.attach(labelled_df)).agg(
            F.lit(name).alias("profile_set"),
            F.count("*").alias("pair_count"),
            rmse(prediction, stars).alias("rmse"),
            F.count_if("is_closed").alias("closed_pair_count"),
            rmse(F.when(F.col("is_closed"), prediction), stars).alias("closed_rmse"),
        )

    return union_all(
        run_concurrently(ratings.sparkSession, evaluate_profile_set, profile_sets)
    )
