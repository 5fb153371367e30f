"""Jobs that evaluate, blend, rank and export the scores in the model serving log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.scores import TREE_WEIGHT, blend_scores, is_finite
from ratingflow.operators import evaluation, ranking
from ratingflow.operators.screening import approximate_quantiles
from ratingflow.sources.predictions_csv import read_predictions, write_predictions
from ratingflow.sources.tables import read_profile_sources, read_table
from ratingflow.workspace import scratch_path

_REQUEST_IDS = ("request_id", "user_id", "business_id")


def _load_serving_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "served_scores")


def prediction_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the RMSE and MAE of served scores against the observed ratings."""
    return evaluation.compute_error_metrics(
        _load_serving_log(spark, folder), "tree_score"
    )


def prediction_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prediction error of each labelled request, for error analysis."""
    return evaluation.with_residuals(
        _load_serving_log(spark, folder), "tree_score"
    ).select(*_REQUEST_IDS, "absolute_error", "squared_error", "error_bucket")


def error_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count served scores by absolute error, in one-star buckets."""
    return evaluation.error_histogram(_load_serving_log(spark, folder), "tree_score")


def error_by_cold_start_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error metrics segmented by whether the user and the business have profiles."""
    sources = read_profile_sources(spark, folder)
    serving_log = _load_serving_log(spark, folder)
    return evaluation.error_by_segment(
        serving_log, sources.businesses, sources.users, "tree_score"
    )


def approx_error_quantiles(
    spark: SparkSession, folder: str, percent_points: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of the absolute error for each experiment arm."""
    errors = evaluation.with_residuals(
        _load_serving_log(spark, folder).dropna(subset="arm"), "tree_score"
    )
    quantiles = approximate_quantiles(
        errors, "arm", F.col("absolute_error"), percent_points
    )
    return quantiles.toDF("arm", "percent_point", "error_count", "error_quantile")


def ab_test_readout(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the candidate and control models with a t-test on per-user mean squared error."""
    return evaluation.compare_arms(_load_serving_log(spark, folder), "tree_score")


def hybrid_blend_scores(
    spark: SparkSession, folder: str, tree_weight: float = TREE_WEIGHT
) -> DataFrame:
    """Compute a weighted average of each request's tree score and collaborative score, if any."""
    tree_score = F.col("tree_score")
    cf_score = F.col("cf_score")
    return _load_serving_log(spark, folder).select(
        *_REQUEST_IDS,
        blend_scores(tree_score, cf_score, tree_weight).alias("prediction"),
        (is_finite(tree_score) & is_finite(cf_score))
        .eqNullSafe(True)
        .alias("is_blended"),
    )


def hybrid_weight_sweep(
    spark: SparkSession, folder: str, tree_percents: Sequence[int] = range(0, 101, 5)
) -> DataFrame:
    """Compute the RMSE of blended tree and collaborative scores for each candidate weight."""
    serving_log = _load_serving_log(spark, folder)
    return evaluation.blend_weight_sweep(
        serving_log, "tree_score", "cf_score", tree_percents
    )


def top_businesses_per_user(
    spark: SparkSession, folder: str, count: int = 5
) -> DataFrame:
    """Return the top ``count`` businesses each user has not rated, by latest served score."""
    scores = _load_serving_log(spark, folder).withColumnRenamed("tree_score", "score")
    latest = ranking.latest_per_pair(
        scores.where(is_finite(F.col("score"))), "score", "request_id"
    )
    unrated = ranking.without_rated(latest, read_table(spark, folder, "ratings"))
    return ranking.best_per_user(unrated, count)


def export_predictions_csv(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export served scores as CSV for downstream consumers and return the written rows."""
    path = output or scratch_path(spark, "predictions.csv")
    predictions = _load_serving_log(spark, folder).withColumnRenamed(
        "tree_score", "prediction"
    )
    write_predictions(predictions, path, single_file)
    return read_predictions(spark, path)
