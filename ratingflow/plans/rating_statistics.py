"""Jobs that compute rating statistics per user and business, overall and over time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratingflow.entities import BUSINESS, USER
from ratingflow.operators import history
from ratingflow.operators.rating_stats import (
    rater_estimates,
    rating_stats,
    with_out_of_fold_stats,
)
from ratingflow.plans.inputs import load_pairs
from ratingflow.sources.tables import read_table

BACKTEST_CUTOFF = datetime(2024, 1, 1)


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rating count, mean, variance, stddev, exact median and mode per user."""
    return rating_stats(read_table(spark, folder, "ratings"), [USER.key])


def business_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rating count, mean, variance, stddev, exact median and mode per business."""
    return rating_stats(read_table(spark, folder, "ratings"), [BUSINESS.key])


def out_of_fold_rating_stats(
    spark: SparkSession, folder: str, folds: int = 5
) -> DataFrame:
    """Compute out-of-fold user and business statistics for each rating to avoid label leakage."""
    stats_df = with_out_of_fold_stats(read_table(spark, folder, "ratings"), folds)
    return stats_df.drop("user_id", "business_id", "stars", "rated_at")


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct raters per business, a measure of support for collaborative filtering."""
    return rater_estimates(read_table(spark, folder, "ratings"))


def prior_user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """For each rating, compute statistics over the same user's earlier ratings."""
    return history.prior_stats(read_table(spark, folder, "ratings"), USER)


def prior_business_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """For each rating, compute statistics over the same business's earlier ratings."""
    return history.prior_stats(read_table(spark, folder, "ratings"), BUSINESS)


def pair_stats_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Compute point-in-time user and business statistics for each pair as of its request time."""
    ratings = read_table(spark, folder, "ratings")
    return history.stats_as_of(
        load_pairs(spark, folder), ratings, ["pair_id"], "asked_at"
    )


def monthly_business_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly and cumulative statistics per business for each month it was rated."""
    return history.monthly_stats(read_table(spark, folder, "ratings"), BUSINESS)


def sequential_stats_backtest(
    spark: SparkSession, folder: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Compare the monthly prediction RMSE of running means and means frozen at ``cutoff``."""
    return history.backtest_frozen_vs_updated(
        read_table(spark, folder, "ratings"), cutoff
    )
