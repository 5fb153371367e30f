"""Feature loaders shared by most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators.features import FeatureStore
from ratingflow.sources.tables import read_profile_sources, read_table

PAIR_IDS = ("pair_id", "user_id", "business_id")
CURRENT_YEAR = 2025


def load_feature_store(spark: SparkSession, tables: str) -> FeatureStore:
    return FeatureStore.build(read_profile_sources(spark, tables))


def load_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Load the pairs to score, dropping the held-out stars to prevent label leakage."""
    return read_table(spark, tables, "score_pairs").drop("stars")


def load_training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Load all ratings with their 15 features."""
    return load_feature_store(spark, tables).attach(
        read_table(spark, tables, "ratings")
    )


def load_feature_rows(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Load all ratings and pairs with their 15 features, materializing the feature store once."""
    store = load_feature_store(spark, tables).materialized()
    return (
        store.attach(read_table(spark, tables, "ratings")),
        store.attach(read_table(spark, tables, "score_pairs")),
    )
