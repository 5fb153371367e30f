"""Jobs that build, scale and profile model features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.entities import BUSINESS, ROW_KEY, union_ratings_and_pairs
from ratingflow.models.boosted_trees import DEFAULT_INPUTS
from ratingflow.operators import cold_start, screening
from ratingflow.operators.activity import aggregate_business_activity, aggregate_tips
from ratingflow.operators.density import density_clusters
from ratingflow.operators.extra_features import account_ages
from ratingflow.operators.features import (
    BUSINESS_FEATURES,
    FEATURES,
    join_entity_features,
    filter_open_businesses,
)
from ratingflow.operators.id_codes import id_dictionary, with_id_codes
from ratingflow.operators.interactions import (
    INTERACTION_FEATURES,
    with_interaction_features,
)
from ratingflow.operators.ranking import PAIR_KEY
from ratingflow.operators.scaling import FeatureRanges
from ratingflow.plans.inputs import (
    CURRENT_YEAR,
    PAIR_IDS,
    load_feature_rows,
    load_feature_store,
    load_pairs,
    load_training_rows,
)
from ratingflow.sources.outputs import replace_table
from ratingflow.sources.tables import read_profile_sources, read_table
from ratingflow.workspace import materialize, scratch_path


def business_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the eight business features from business profiles and the three activity logs."""
    return load_feature_store(spark, folder).businesses


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seven user features from user profiles and the tip log."""
    return load_feature_store(spark, folder).users


def business_activity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count photos, tips and check-ins per business in the logs, with or without a profile."""
    sources = read_profile_sources(spark, folder)
    return aggregate_business_activity(sources.photos, sources.tips, sources.checkins)


def training_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the training table: one row per rating, with its label and 15 features."""
    features_df = load_training_rows(spark, folder)
    training_df = features_df.select(
        "rating_id", "user_id", "business_id", "stars", *FEATURES
    )
    return replace_table(training_df, output or scratch_path(spark, "training"))


def scoring_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the scoring table: one row per pair, with its 15 features and no label."""
    features_df = load_feature_store(spark, folder).attach(load_pairs(spark, folder))
    scoring_df = features_df.select(*PAIR_IDS, *FEATURES)
    return replace_table(scoring_df, output or scratch_path(spark, "scoring"))


def model_input_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rating's assembled feature vector as ordered, non-null numeric columns."""
    vectors = DEFAULT_INPUTS.assemble(load_training_rows(spark, folder), "vector")
    feature_cols = (
        F.col("slots")[index].alias(name) for index, name in enumerate(FEATURES)
    )
    unpacked = vectors.withColumn("slots", vector_to_array("vector"))
    return unpacked.select("rating_id", "stars", *feature_cols)


def open_business_features(spark: SparkSession, folder: str) -> DataFrame:
    """Join business features to every rating, using only the profiles of open businesses."""
    profiles = filter_open_businesses(load_feature_store(spark, folder).businesses)
    has_profile = ~F.col(BUSINESS.cold_flag)
    return join_entity_features(
        read_table(spark, folder, "ratings"), profiles, BUSINESS
    ).select(
        "rating_id",
        "business_id",
        has_profile.alias("has_open_profile"),
        *BUSINESS_FEATURES,
    )


def cold_start_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the two means used to impute stars for businesses and users without a profile."""
    sources = read_profile_sources(spark, folder)
    return cold_start.compute_profile_means(sources.businesses, sources.users)


def cold_start_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count ratings and pairs missing a user profile, a business profile, both or neither."""
    sources = read_profile_sources(spark, folder)
    ratings = read_table(spark, folder, "ratings")
    pairs = load_pairs(spark, folder)
    return cold_start.compute_segment_coverage(
        ratings, pairs, sources.businesses, sources.users
    )


def user_tip_likes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each user's tips and the likes they received."""
    return aggregate_tips(read_table(spark, folder, "tips"), "user_id")


def user_account_age(
    spark: SparkSession, folder: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Compute account age in years: 0 if the signup date is missing, null if it is malformed."""
    return account_ages(read_table(spark, folder, "user_profiles"), current_year)


def minmax_scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scale rating and pair features, using ranges fitted on the ratings only."""
    training_df, scoring_df = load_feature_rows(spark, folder)
    ranges = FeatureRanges.learn(training_df, FEATURES)
    return ranges.transform(union_ratings_and_pairs(training_df, scoring_df, FEATURES))


def feature_screening_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each feature's null count, range, label correlation and training-to-scoring drift."""
    return screening.screen_features(*load_feature_rows(spark, folder), FEATURES)


def approx_feature_quantiles(
    spark: SparkSession,
    folder: str,
    percent_points: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate feature quantiles over all ratings, for binning and outlier detection."""
    return screening.feature_quantiles(
        load_training_rows(spark, folder), FEATURES, percent_points
    )


def id_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Assign dense integer codes to the user and business IDs across ratings and pairs."""
    return id_dictionary(
        read_table(spark, folder, "ratings"), load_pairs(spark, folder)
    )


def encode_pair_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the IDs in ratings and pairs as dense integers, using a shared dictionary."""
    ratings = read_table(spark, folder, "ratings")
    pairs = read_table(spark, folder, "score_pairs")
    combined_df = union_ratings_and_pairs(
        ratings, pairs, ["user_id", "business_id", "stars"]
    )
    return with_id_codes(combined_df, materialize(id_dictionary(ratings, pairs)))


def business_density_clusters(
    spark: SparkSession,
    folder: str,
    radius_metres: float = 200.0,
    min_neighbours: int = 5,
) -> DataFrame:
    """Cluster businesses by location with DBSCAN."""
    return density_clusters(
        read_table(spark, folder, "businesses"), radius_metres, min_neighbours
    )


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build friend rating, shared-category rating and tip features for every rating and pair."""
    table_names = ("ratings", "businesses", "user_profiles", "tips")
    ratings, businesses, users, tips = (
        read_table(spark, folder, name) for name in table_names
    )
    combined_df = union_ratings_and_pairs(ratings, load_pairs(spark, folder), PAIR_KEY)
    features_df = with_interaction_features(
        combined_df, ratings, businesses, users, tips
    )
    return features_df.select(*ROW_KEY, *INTERACTION_FEATURES)
