"""Readers for the rating site's Parquet tables, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators.features import ProfileSources

_LINES_SCHEMA = "line_id bigint, feed string, file_name string, line_text string"

# Timestamps are UTC stored as timestamp_ntz, so results don't depend on the session time zone.
SCHEMAS = {
    "ratings": (
        "rating_id bigint, user_id string, business_id string, stars double, "
        "rated_at timestamp_ntz"
    ),
    "score_pairs": (
        "pair_id bigint, user_id string, business_id string, stars double, asked_at timestamp_ntz"
    ),
    "businesses": (
        "business_id string, business_name string, city string, latitude double, "
        "longitude double, stars double, review_count bigint, is_open int, "
        "attributes map<string,string>, categories string"
    ),
    "user_profiles": (
        "user_id string, review_count bigint, average_stars double, fans bigint, useful bigint, "
        "funny bigint, cool bigint, friends string, member_since string, "
        "counters map<string,bigint>"
    ),
    "photos": "photo_id string, business_id string, caption string",
    "tips": (
        "business_id string, user_id string, likes bigint, tip_text string, "
        "tipped_at timestamp_ntz"
    ),
    "checkins": "business_id string, time_slots map<string,bigint>",
    "served_scores": (
        "request_id bigint, user_id string, business_id string, arm string, tree_score double, "
        "cf_score double, stars double, served_at timestamp_ntz"
    ),
    "csv_lines": _LINES_SCHEMA,
    "json_lines": _LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_profile_sources(spark: SparkSession, data_dir: str) -> ProfileSources:
    """Read the five source tables for the model's features."""
    return ProfileSources(
        businesses=read_table(spark, data_dir, "businesses"),
        users=read_table(spark, data_dir, "user_profiles"),
        photos=read_table(spark, data_dir, "photos"),
        tips=read_table(spark, data_dir, "tips"),
        checkins=read_table(spark, data_dir, "checkins"),
    )
