"""Cold-start coverage and the default values used for missing profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.entities import BUSINESS, PAIRS, TRAIN, USER, union_ratings_and_pairs
from ratingflow.operators.joins import balanced_join, build_label_grid, union_all

SEGMENTS = ("both_known", "cold_user", "cold_business", "both_cold")


def compute_profile_means(businesses: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row with the mean and non-null count of stars for business and user profiles."""
    stars = union_all([businesses.select("stars"), users.select("average_stars")])
    return stars.agg(
        F.avg("stars").alias("business_mean"),
        F.count("stars").alias("business_count"),
        F.avg("average_stars").alias("user_mean"),
        F.count("average_stars").alias("user_count"),
    )


def with_segment(df: DataFrame, businesses: DataFrame, users: DataFrame) -> DataFrame:
    """Add a ``segment`` column indicating whether the user, business or both lack a profile."""
    flagged = df
    for entity, profiles in ((BUSINESS, businesses), (USER, users)):
        known_ids = profiles.select(entity.key, F.lit(False).alias(entity.cold_flag))
        flagged = balanced_join(flagged, known_ids, entity.key)
    cold_user = F.col(USER.cold_flag).isNull()
    cold_business = F.col(BUSINESS.cold_flag).isNull()
    segment = F.lit(list(SEGMENTS))[
        cold_user.cast("int") + 2 * cold_business.cast("int")
    ]
    return flagged.select(*df.columns, segment.alias("segment"))


def compute_segment_coverage(
    ratings: DataFrame, pairs: DataFrame, businesses: DataFrame, users: DataFrame
) -> DataFrame:
    """Count rows and distinct IDs per segment for ratings and pairs, including empty segments."""
    combined = union_ratings_and_pairs(ratings, pairs, ["user_id", "business_id"])
    label_grid = build_label_grid(
        ratings.sparkSession, row_set=(TRAIN, PAIRS), segment=SEGMENTS
    )
    total_rows = F.sum("row_count").over(Window.partitionBy("row_set"))
    return (
        union_all([with_segment(combined, businesses, users), label_grid])
        .groupBy("row_set", "segment")
        .agg(
            F.count("row_id").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.count_distinct("business_id").alias("business_count"),
        )
        .withColumn("row_share", F.try_divide("row_count", total_rows))
    )
