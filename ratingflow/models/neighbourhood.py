"""Item-based collaborative filtering: predict from the user's ratings of similar businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.id_codes import fingerprint, replace_keys, with_surrogate_key
from ratingflow.operators.joins import balanced_join
from ratingflow.operators.ranking import PAIR_KEY
from ratingflow.operators.similarity import (
    MIN_COMMON_USERS,
    get_latest_ratings,
    positive_similarities,
)
from ratingflow.workspace import materialize


def predict_from_neighbours(
    ratings: DataFrame,
    pairs: DataFrame,
    min_common_users: int = MIN_COMMON_USERS,
    column: str = "prediction",
) -> DataFrame:
    """Add ``neighbour_count`` and the predicted rating to ``pairs``.

    A pair's neighbours are all businesses the user rated that correlate positively with the target
    business. The prediction is the target's mean rating plus the similarity-weighted average of
    the user's deviations from each neighbour's mean. Unrated businesses get the global mean.
    """
    ratings, pairs = _with_integer_ids(ratings, pairs)
    latest_ratings = get_latest_ratings(ratings)
    similarities = positive_similarities(latest_ratings, min_common_users, wanted=pairs)
    similarities = materialize(similarities.drop("common_users"))
    means = materialize(
        latest_ratings.groupBy("business_id").agg(F.avg("stars").alias("mean_stars"))
    )
    user_ratings = latest_ratings.withColumnRenamed("business_id", "neighbour_id")

    neighbours = _find_rated_neighbours(
        pairs.select(*PAIR_KEY).distinct(), user_ratings, similarities
    )
    deviation = F.col("stars") - F.col("mean_stars")
    adjustments = (
        balanced_join(
            neighbours, means.toDF("neighbour_id", "mean_stars"), "neighbour_id"
        )
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("neighbour_count"),
            (F.sum(F.col("similarity") * deviation) / F.sum("similarity")).alias(
                "shift"
            ),
        )
    )
    baseline = F.coalesce("mean_stars", latest_ratings.agg(F.avg("stars")).scalar())
    return (
        balanced_join(balanced_join(pairs, adjustments, PAIR_KEY), means, "business_id")
        .fillna(0, ["neighbour_count", "shift"])
        .select(
            "request.*", "neighbour_count", (baseline + F.col("shift")).alias(column)
        )
    )


def _with_integer_ids(
    ratings: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Encode the ids in both DataFrames as integers, which are far cheaper to fan out and shuffle.

    Unrated businesses get a null id. Each pair's original columns go in the ``request`` struct.
    """
    users = ratings.select("user_id").union(pairs.select("user_id")).distinct()
    user_key = fingerprint(users, ["user_id"]).alias("user_id")
    business_keys = with_surrogate_key(ratings.select("business_id").distinct(), "code")
    ratings = ratings.select(user_key, "business_id", "stars", "rating_id")
    ratings = replace_keys(ratings, {("business_id",): business_keys})
    pairs = pairs.select(
        user_key, "business_id", F.struct(*pairs.columns).alias("request")
    )
    pairs = balanced_join(pairs, business_keys, "business_id").drop("business_id")
    ratings, pairs = (
        df.withColumnRenamed("code", "business_id") for df in (ratings, pairs)
    )
    return ratings, materialize(pairs)


def _find_rated_neighbours(
    pairs: DataFrame, user_ratings: DataFrame, similarities: DataFrame
) -> DataFrame:
    """For each pair, find the businesses the user rated that are similar to the target business.

    Each pair is joined first to whichever side has fewer matches, then to the other. This limits
    join fan-out for very active users and very popular businesses.
    """
    rated_counts = user_ratings.groupBy("user_id").agg(
        F.count("*").alias("rated_count")
    )
    similar_counts = similarities.groupBy("business_id").agg(
        F.count("*").alias("similar_count")
    )
    join_order_df = balanced_join(pairs, rated_counts, "user_id", "inner")
    join_order_df = materialize(
        balanced_join(join_order_df, similar_counts, "business_id", "inner").select(
            *PAIR_KEY, (F.col("rated_count") <= F.col("similar_count")).alias("by_user")
        )
    )
    by_user_df = balanced_join(
        join_order_df.where("by_user"), user_ratings, "user_id", "inner"
    )
    by_user_df = balanced_join(
        by_user_df, similarities, ["business_id", "neighbour_id"], "inner"
    )
    by_business_df = balanced_join(
        join_order_df.where(~F.col("by_user")), similarities, "business_id", "inner"
    )
    by_business_df = balanced_join(
        by_business_df, user_ratings, ["user_id", "neighbour_id"], "inner"
    )
    return by_user_df.unionByName(by_business_df)
