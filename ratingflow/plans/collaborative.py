"""Collaborative filtering jobs, standalone or blended with the tree model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.scores import TREE_WEIGHT, blend_scores
from ratingflow.models.bias import fit_bias_model
from ratingflow.models.boosted_trees import fit_rating_model
from ratingflow.models.factorization import (
    DEFAULT_FACTOR_SETTINGS,
    FactorSettings,
    fit_factor_model,
)
from ratingflow.models.neighbourhood import predict_from_neighbours
from ratingflow.models.rating_matrix import RatingMatrix
from ratingflow.models.recommend import recommend
from ratingflow.models.settings import TUNED_SETTINGS, BoostingSettings
from ratingflow.operators import similarity
from ratingflow.operators.evaluation import compare_predictors
from ratingflow.operators.id_codes import fingerprint
from ratingflow.plans.inputs import PAIR_IDS, load_feature_store, load_pairs
from ratingflow.sources.tables import read_table
from ratingflow.workspace import run_concurrently


def _load_pair_ids(spark: SparkSession, tables: str) -> DataFrame:
    return load_pairs(spark, tables).select(*PAIR_IDS)


def rating_bias_model(
    spark: SparkSession, folder: str, sweeps: int = 10, damping: float = 5.0
) -> DataFrame:
    """Predict each pair's rating as the global mean plus user and business biases."""
    model = fit_bias_model(read_table(spark, folder, "ratings"), sweeps, damping)
    return model.predict(_load_pair_ids(spark, folder))


def business_similarity(
    spark: SparkSession, folder: str, neighbours: int = 20
) -> DataFrame:
    """Return each business's nearest neighbours by Pearson correlation over common users."""
    ratings = read_table(spark, folder, "ratings")
    # User ids only need to be distinct here, so replace them with much smaller integer keys.
    user_key = fingerprint(ratings.select("user_id").distinct(), ["user_id"])
    latest = similarity.get_latest_ratings(ratings.withColumn("user_id", user_key))
    return similarity.nearest_neighbours(
        similarity.positive_similarities(latest), neighbours
    )


def neighbourhood_cf_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each pair's rating from the user's ratings of similar businesses."""
    return predict_from_neighbours(
        read_table(spark, folder, "ratings"), _load_pair_ids(spark, folder)
    )


def matrix_factorization_predictions(
    spark: SparkSession, folder: str, factors: FactorSettings = DEFAULT_FACTOR_SETTINGS
) -> DataFrame:
    """Predict each pair's rating from latent factors; null for cold-start users or businesses."""
    model = fit_factor_model(read_table(spark, folder, "ratings"), factors)
    return model.predict(_load_pair_ids(spark, folder))


def recommend_unrated_businesses(
    spark: SparkSession,
    folder: str,
    count: int = 10,
    factors: FactorSettings = DEFAULT_FACTOR_SETTINGS,
) -> DataFrame:
    """Recommend each user's top ``count`` unrated businesses by factor model score."""
    ratings = read_table(spark, folder, "ratings")
    return recommend(fit_factor_model(ratings, factors), ratings, count)


def _hybrid_scores(
    spark: SparkSession,
    tables: str,
    pairs: DataFrame,
    settings: BoostingSettings,
    tree_weight: float,
    matrix: RatingMatrix | None = None,
) -> DataFrame:
    ratings = read_table(spark, tables, "ratings")
    store = load_feature_store(spark, tables).materialized()
    fit_functions = (
        lambda: fit_rating_model(store.attach(ratings), settings),
        lambda: fit_factor_model(matrix or ratings),
    )
    tree_model, factor_model = run_concurrently(spark, lambda fit: fit(), fit_functions)
    scored = factor_model.predict(
        tree_model.predict(store.attach(pairs), "tree_prediction"), "cf_prediction"
    )
    blended = blend_scores(
        F.col("tree_prediction"), F.col("cf_prediction"), tree_weight
    )
    return scored.select(
        *pairs.columns,
        "is_warm",
        "tree_prediction",
        "cf_prediction",
        blended.alias("prediction"),
    )


def hybrid_model_predictions(
    spark: SparkSession,
    folder: str,
    settings: BoostingSettings = TUNED_SETTINGS,
    tree_weight: float = TREE_WEIGHT,
) -> DataFrame:
    """Predict each pair's rating as a weighted average of the tree and factor model scores."""
    return _hybrid_scores(
        spark, folder, _load_pair_ids(spark, folder), settings, tree_weight
    )


def compare_models(
    spark: SparkSession,
    folder: str,
    settings: BoostingSettings = TUNED_SETTINGS,
    tree_weight: float = TREE_WEIGHT,
) -> DataFrame:
    """Compare each model's error on the labelled pairs to decide which one to deploy.

    All models are evaluated on the same two sets: 'all' pairs, and 'warm' pairs, whose user and
    business both have ratings. For cold-start pairs, factorization falls back to the bias model.
    """
    ratings = read_table(spark, folder, "ratings")
    labelled = read_table(spark, folder, "score_pairs").dropna(subset="stars")
    scored = predict_from_neighbours(ratings, labelled, column="neighbourhood")
    matrix = RatingMatrix.of(ratings)
    scored = fit_bias_model(matrix).predict(scored, "bias")
    scored = _hybrid_scores(spark, folder, scored, settings, tree_weight, matrix)
    predictors = {
        "mean": ratings.agg(F.avg("stars")).scalar(),
        "bias": F.col("bias"),
        "neighbourhood": F.col("neighbourhood"),
        "factorization": F.coalesce("cf_prediction", "bias"),
        "trees": F.col("tree_prediction"),
        "hybrid": F.col("prediction"),
    }
    pair_sets = F.when(F.col("is_warm"), F.lit(["all", "warm"])).otherwise(
        F.lit(["all"])
    )
    scored = scored.withColumn("pair_set", F.explode(pair_sets))
    return compare_predictors(scored, predictors, "pair_set")
