"""Scoring for an A/B test of two feature sets, evaluated by ``serving_log.ab_test_readout``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.models.boosted_trees import (
    ModelInputs,
    RatingModel,
    TrainingSet,
    fit_rating_model,
)
from ratingflow.models.experiments import BASE_FEATURES
from ratingflow.models.settings import TUNED_SETTINGS, BoostingSettings
from ratingflow.operators.features import FEATURES
from ratingflow.operators.joins import union_all
from ratingflow.plans.inputs import load_feature_rows
from ratingflow.sources.outputs import replace_table
from ratingflow.workspace import (
    run_concurrently,
    materialize,
    scratch_path,
    scratch_scope,
)


def assigned_arm(seed: int, candidate_share: float) -> Column:
    """Assign an experiment arm by hashing ``user_id``.

    Increasing ``candidate_share`` only moves users from control to candidate.
    """
    normalized_hash = F.xxhash64(F.lit(seed).cast("long"), "user_id") / 2.0**64 + 0.5
    return F.when(normalized_hash < candidate_share, "candidate").otherwise("control")


def ab_test_scoring(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: BoostingSettings = TUNED_SETTINGS,
    control_features: Sequence[str] = BASE_FEATURES,
    candidate_features: Sequence[str] = FEATURES,
    candidate_share: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Split users into two arms and score each pair with the model for its user's arm.

    Models are saved in ``<output>/models``. The predictions overwrite the serving log in
    ``output``, which can then be passed to ``ab_test_readout`` as its folder.
    """
    output = output or scratch_path(spark, "ab_test")
    features_by_arm = {
        "control": tuple(control_features),
        "candidate": tuple(candidate_features),
    }
    for arm in features_by_arm:
        RatingModel.check_destination(spark, f"{output}/models/{arm}")
    with scratch_scope():
        ratings, pairs = load_feature_rows(spark, folder)
        training_set = TrainingSet.store(
            ratings.select("stars", *FEATURES), settings.partitions
        )
        pairs = materialize(
            pairs.withColumn("arm", assigned_arm(seed, candidate_share))
        )

        def train_and_score(arm: str) -> DataFrame:
            model = fit_rating_model(
                training_set, settings, ModelInputs(features_by_arm[arm])
            )
            model.save(spark, f"{output}/models/{arm}")
            return model.predict(pairs.where(F.col("arm") == arm), "tree_score")

        serving_log = union_all(
            run_concurrently(spark, train_and_score, features_by_arm)
        ).select(
            F.col("pair_id").alias("request_id"),
            "user_id",
            "business_id",
            "arm",
            "tree_score",
            F.lit(None).cast("double").alias("cf_score"),
            "stars",
            F.col("asked_at").alias("served_at"),
        )
        serving_log = replace_table(serving_log, f"{output}/served_scores.parquet")
    return serving_log.select(
        F.col("request_id").alias("pair_id"),
        "user_id",
        "business_id",
        "arm",
        F.col("tree_score").alias("prediction"),
    )
