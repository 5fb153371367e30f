"""Persisted totals and statistics that are updated incrementally from new batches.

Merges are idempotent: a batch is identified by its name and merging it again is a no-op, so an
interrupted job can be resumed by rerunning it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.entities import ENTITY_KEY, unpivot_by_entity
from ratingflow.functions.moments import moment_statistics, moment_columns, sum_moments
from ratingflow.operators.activity import union_activity_logs, sum_activity_counts
from ratingflow.sources.batch_tables import KeyedTable


class ActivityTotals:
    """Running photo, tip and check-in counts per business."""

    SCHEMA = (
        "business_id string, photo_count bigint, tip_count bigint, checkin_count bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, self.SCHEMA, ["business_id"])

    def merge(
        self, batch_id: str, photos: DataFrame, tips: DataFrame, checkins: DataFrame
    ) -> bool:
        """Merge a batch of the three activity logs. Return False if it was already merged."""
        activity = union_activity_logs(photos, tips, checkins)
        return self._table.accumulate(batch_id, activity, sum_activity_counts())

    def read(self) -> DataFrame:
        return self._table.read()


class RatingTotals:
    """Running count, mean and standard deviation of star ratings per user and per business."""

    SCHEMA = (
        "entity_kind string, entity_id string, rating_count bigint, stars_sum double, "
        "stars_square_sum double, last_rating_id bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, self.SCHEMA, ENTITY_KEY)

    def merge(self, batch_id: str, ratings: DataFrame) -> bool:
        """Merge a batch of ratings. Return False if it was already merged."""
        aggregates = [*sum_moments(), F.max("last_rating_id").alias("last_rating_id")]
        last_rating_id = F.col("rating_id").alias("last_rating_id")
        totals = unpivot_by_entity(
            ratings, *moment_columns(F.col("stars")), last_rating_id
        )
        return self._table.accumulate(batch_id, totals, aggregates)

    def moments_for(self, ratings: DataFrame) -> DataFrame:
        """Return the stored moments for only the users and businesses in ``ratings``."""
        return self._table.read(matching=unpivot_by_entity(ratings))

    def read(self) -> DataFrame:
        stats = moment_statistics()
        return self._table.read().select(
            *ENTITY_KEY,
            "rating_count",
            stats["mean"].alias("mean_stars"),
            stats["stddev"].alias("stddev_stars"),
            "last_rating_id",
        )
