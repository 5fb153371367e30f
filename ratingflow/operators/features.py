"""The 15 features of a (user, business) pair, the same for training and for scoring.

Each feature depends on the business alone or on the user alone, so it is computed once per profile
and looked up per pair. An id without a profile is a *cold start*.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.entities import BUSINESS, USER, Entity
from ratingflow.functions import profile
from ratingflow.operators.activity import (
    ACTIVITY_COUNT_COLUMNS,
    aggregate_business_activity,
)
from ratingflow.operators.joins import balanced_join
from ratingflow.workspace import run_concurrently, materialize

BUSINESS_FEATURES = (
    "b_stars",
    "b_review_count",
    "b_is_open",
    "b_attribute_count",
    "b_category_count",
    "b_photo_count",
    "b_checkin_count",
    "b_tip_count",
)
USER_FEATURES = (
    "u_review_count",
    "u_average_stars",
    "u_fans",
    "u_vote_count",
    "u_compliment_count",
    "u_friend_count",
    "u_tip_count",
)
FEATURES = BUSINESS_FEATURES + USER_FEATURES

_AVERAGE_STARS_COLUMNS = {BUSINESS: "b_stars", USER: "u_average_stars"}


@dataclass(frozen=True)
class ProfileSources:
    """Input profiles and activity logs, loaded from tables or raw files."""

    businesses: DataFrame
    users: DataFrame
    photos: DataFrame
    tips: DataFrame
    checkins: DataFrame


def business_profile_features(businesses: DataFrame) -> DataFrame:
    """Extract the five features that depend only on the business profile."""
    return businesses.select(
        "business_id",
        F.col("stars").alias("b_stars"),
        F.col("review_count").alias("b_review_count"),
        F.col("is_open").alias("b_is_open"),
        profile.attribute_count(F.col("attributes")).alias("b_attribute_count"),
        profile.category_count(F.col("categories")).alias("b_category_count"),
    )


def build_business_features(
    businesses: DataFrame, photos: DataFrame, tips: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Build the eight features for each business. Missing activity counts default to 0."""
    rename_map = {name: f"b_{name}" for name in ACTIVITY_COUNT_COLUMNS}
    totals = aggregate_business_activity(photos, tips, checkins).withColumnsRenamed(
        rename_map
    )
    return (
        balanced_join(business_profile_features(businesses), totals, "business_id")
        .fillna(0, list(rename_map.values()))
        .select("business_id", *BUSINESS_FEATURES)
    )


def user_profile_features(
    users: DataFrame, friend_placeholders: Sequence[str] = ()
) -> DataFrame:
    """Extract the six features that depend only on the user profile."""
    return users.select(
        "user_id",
        F.col("review_count").alias("u_review_count"),
        F.col("average_stars").alias("u_average_stars"),
        F.col("fans").alias("u_fans"),
        profile.vote_count(F.col("useful"), F.col("funny"), F.col("cool")).alias(
            "u_vote_count"
        ),
        profile.compliment_count(F.col("counters")).alias("u_compliment_count"),
        profile.friend_count(F.col("friends"), friend_placeholders).alias(
            "u_friend_count"
        ),
    )


def build_user_features(
    users: DataFrame, tips: DataFrame, friend_placeholders: Sequence[str] = ()
) -> DataFrame:
    """Build the seven features for each user. A missing tip count defaults to 0."""
    profiles = user_profile_features(users, friend_placeholders)
    tip_counts = tips.groupBy("user_id").agg(F.count("*").alias("u_tip_count"))
    return balanced_join(profiles, tip_counts, "user_id").fillna(0, ["u_tip_count"])


def join_entity_features(
    df: DataFrame, features: DataFrame, entity: Entity
) -> DataFrame:
    """Left-join an entity's features to ``df`` and add its cold-start flag.

    Cold-start IDs are imputed with the unweighted mean stars of all profiles and a review count
    of 0. Their other features stay null, which the model distinguishes from 0. Nulls in existing
    profiles are also preserved.
    """
    is_cold = F.col(entity.cold_flag).isNull()
    stars_col = _AVERAGE_STARS_COLUMNS[entity]
    review_count_col = f"{entity.prefix}_review_count"
    mean_stars = features.agg(F.avg(stars_col)).scalar()
    flagged_features = features.withColumn(entity.cold_flag, F.lit(False))
    return balanced_join(df, flagged_features, entity.key).withColumns(
        {
            stars_col: F.when(is_cold, mean_stars).otherwise(F.col(stars_col)),
            review_count_col: F.when(is_cold, 0).otherwise(F.col(review_count_col)),
            entity.cold_flag: is_cold,
        }
    )


@dataclass(frozen=True)
class FeatureStore:
    """Business and user feature tables, ready to be joined to pairs."""

    businesses: DataFrame
    users: DataFrame

    @classmethod
    def build(cls, sources: ProfileSources) -> FeatureStore:
        return cls(
            build_business_features(
                sources.businesses, sources.photos, sources.tips, sources.checkins
            ),
            build_user_features(sources.users, sources.tips),
        )

    def materialized(self) -> FeatureStore:
        """Materialize both tables to avoid recomputation when the store is reused."""
        spark = self.users.sparkSession
        return FeatureStore(
            *run_concurrently(spark, materialize, (self.businesses, self.users))
        )

    def open_only(self) -> FeatureStore:
        """Return a store with only open businesses; all others are treated as cold starts."""
        return FeatureStore(filter_open_businesses(self.businesses), self.users)

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Add the 15 features, ``cold_business`` and ``cold_user``; other columns pass through."""
        return join_entity_features(
            join_entity_features(pairs, self.businesses, BUSINESS), self.users, USER
        )


def filter_open_businesses(business_features: DataFrame) -> DataFrame:
    """Keep only the businesses that are known to be open."""
    return business_features.where(F.col("b_is_open") == 1)
