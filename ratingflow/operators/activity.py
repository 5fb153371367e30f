"""Aggregations over the photo, tip and check-in logs. Log rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.profile import map_value_sum
from ratingflow.operators.joins import union_all

ACTIVITY_COUNT_COLUMNS = ("photo_count", "tip_count", "checkin_count")


def sum_activity_counts() -> list[Column]:
    """Return a sum expression for each activity count column, coalescing null sums to 0."""
    return [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ACTIVITY_COUNT_COLUMNS
    ]


def union_activity_logs(
    photos: DataFrame, tips: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Union the three logs into per-row activity counts, dropping null business ids."""
    checkin_count = map_value_sum(F.col("time_slots"))
    logs = [
        photos.select("business_id", F.lit(1).alias("photo_count")),
        tips.select("business_id", F.lit(1).alias("tip_count")),
        checkins.select("business_id", checkin_count.alias("checkin_count")),
    ]
    return union_all(logs).dropna(subset="business_id")


def aggregate_business_activity(
    photos: DataFrame, tips: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Count photos, tips and check-ins for each business in any log, using a single shuffle."""
    return (
        union_activity_logs(photos, tips, checkins)
        .groupBy("business_id")
        .agg(*sum_activity_counts())
    )


def aggregate_tips(tips: DataFrame, *keys: str) -> DataFrame:
    """Count tips and sum their likes per non-null key. Supports streaming DataFrames."""
    return (
        tips.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("tip_count"),
            F.coalesce(F.sum("likes"), F.lit(0)).alias("like_count"),
        )
    )
