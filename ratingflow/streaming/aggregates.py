"""Lifetime streaming aggregates, each upserted into its own table.

There is no watermark, so late rows are always included and state never expires. The state per key
is only a few numbers, and each batch writes only the keys it updated. Sessions created by
``build_session`` use the RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.entities import ENTITY_KEY, unpivot_by_entity
from ratingflow.functions.histogram import histogram_bar
from ratingflow.functions.moments import moment_statistics, moment_columns, sum_moments
from ratingflow.functions.scores import bucket_counts, rmse
from ratingflow.operators.activity import aggregate_tips
from ratingflow.operators.evaluation import is_scorable
from ratingflow.operators.rating_stats import summarize_histograms
from ratingflow.sources.batch_tables import KeyedTable
from ratingflow.streaming.job import StreamJob

RATING_SCALE = (1.0, 2.0, 3.0, 4.0, 5.0)


class StoredAggregate(StreamJob):
    """A streaming aggregation whose updated rows are upserted into a table."""

    output_mode = "update"
    schema: str
    key: Sequence[str]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = KeyedTable(spark, f"{path}/table", self.schema, self.key)

    def store(self, batch_name: str, batch_df: DataFrame) -> None:
        if not self.table.upsert(batch_name, batch_df):
            # Force evaluation: Spark commits state only when a batch is computed, even on a retry.
            batch_df.write.format("noop").mode("overwrite").save()

    def read(self) -> DataFrame:
        return self.table.read()


class UserRatingStats(StoredAggregate):
    """Streaming rating count, mean and population standard deviation per user."""

    schema = (
        "user_id string, rating_count bigint, mean_stars double, stddev_stars double"
    )
    key = ("user_id",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        stats = moment_statistics()
        return (
            stream_df.select("user_id", *moment_columns(F.col("stars")))
            .groupBy("user_id")
            .agg(*sum_moments())
            .withColumns({"mean_stars": stats["mean"], "stddev_stars": stats["stddev"]})
        )


class BusinessRatingStats(StoredAggregate):
    """Streaming rating count, mean, standard deviation, exact median and mode per business.

    The state is a histogram over ``scale``. A rating that is not in ``scale`` fails the query.
    """

    schema = (
        "business_id string, rating_count bigint, mean_stars double, stddev_stars double, "
        "median_stars double, mode_stars double"
    )
    key = ("business_id",)

    def __init__(
        self, spark: SparkSession, path: str, scale: Sequence[float] = RATING_SCALE
    ):
        super().__init__(spark, path)
        self._scale = sorted(map(float, scale))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        stars = F.col("stars")
        error_msg = F.format_string("%s stars are not on the rating scale", stars)
        valid_stars = F.when(stars.isin(self._scale), stars).otherwise(
            F.raise_error(error_msg)
        )
        bars = [
            histogram_bar(
                F.lit(value),
                F.count_if(stars == value),
                F.min(F.when(stars == value, F.col("rating_id"))),
            )
            for value in self._scale
        ]
        histograms_df = (
            stream_df.withColumn("stars", valid_stars)
            .groupBy("business_id")
            .agg(F.filter(F.array(*bars), lambda bar: bar["n"] > 0).alias("histogram"))
        )
        return summarize_histograms(histograms_df)


class TipCounts(StoredAggregate):
    """Streaming tip and like counts per user and per business."""

    schema = "entity_kind string, entity_id string, tip_count bigint, like_count bigint"
    key = ENTITY_KEY

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_tips(unpivot_by_entity(stream_df, "likes"), *ENTITY_KEY)


class DailyError(StoredAggregate):
    """Streaming RMSE and error bucket counts from the serving log, per UTC day and model version.

    Duplicate requests can arrive arbitrarily late, so every counted request ID stays in the
    deduplication state.
    """

    schema = (
        "served_day date, arm string, n bigint, rmse double, "
        "n_0 bigint, n_1 bigint, n_2 bigint, n_3 bigint, n_4 bigint"
    )
    key = ("served_day", "arm")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        score, stars = F.col("tree_score"), F.col("stars")
        valid_df = stream_df.where(
            is_scorable("tree_score") & F.col("served_at").isNotNull()
        )
        requests_df = valid_df.select(
            "request_id",
            F.col("served_at").cast("date").alias("served_day"),
            F.coalesce("arm", F.lit("unassigned")).alias("arm"),
            score,
            stars,
        )
        error_metrics = [rmse(score, stars).alias("rmse"), *bucket_counts(score, stars)]
        deduplicated_df = requests_df.dropDuplicates(["request_id"])
        return deduplicated_df.groupBy(*self.key).agg(
            F.count("*").alias("n"), *error_metrics
        )
