"""Backfills for the streaming jobs. Each replays a full table as a series of micro-batches.

A backfill stores all of its data under ``output``. Rerun it to resume after an interruption, or run
it on another folder to stream an additional delivery. New content in a previously streamed folder
is rejected unless it is given its own ``delivery`` name.

For live data, create the job with a persistent path and ``start`` it on any streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingflow.incremental.deliveries import resolve_delivery_name, register_delivery
from ratingflow.models.boosted_trees import RatingModel
from ratingflow.models.settings import TUNED_SETTINGS, BoostingSettings
from ratingflow.operators.batching import range_batch_id
from ratingflow.operators.features import FeatureStore
from ratingflow.plans.inputs import load_feature_store, load_pairs
from ratingflow.plans.tree_models import train_and_save
from ratingflow.sources.archive import read_archived_lines, with_archived_names
from ratingflow.sources.feeds import TRAIN_FEED
from ratingflow.sources.outputs import replace_table
from ratingflow.sources.tables import read_table
from ratingflow.streaming import aggregates, online
from ratingflow.streaming.job import StreamJob
from ratingflow.streaming.rating_files import RatingFileIngest
from ratingflow.streaming.replay import replay_files, replay_table
from ratingflow.workspace import scratch_path

BATCHES = 3


def _replay(
    job: StreamJob, rows: DataFrame, order_col: str, batches: int, name: str
) -> DataFrame:
    registration = register_delivery(job.path, name, [rows], batches)
    return replay_table(
        job,
        rows,
        range_batch_id(rows, order_col, registration.batches),
        registration.fingerprint,
    )


def stream_user_rating_stats(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = BATCHES,
    delivery: str | None = None,
) -> DataFrame:
    """Incrementally update each user's lifetime rating count, mean and standard deviation."""
    job = aggregates.UserRatingStats(spark, output or scratch_path(spark, "stream"))
    ratings = read_table(spark, folder, "ratings")
    return _replay(
        job,
        ratings,
        "rating_id",
        batches,
        resolve_delivery_name(spark, folder, delivery),
    )


def stream_business_rating_stats(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = BATCHES,
    delivery: str | None = None,
) -> DataFrame:
    """Incrementally update each business's lifetime rating stats, including median and mode."""
    job = aggregates.BusinessRatingStats(spark, output or scratch_path(spark, "stream"))
    ratings = read_table(spark, folder, "ratings")
    return _replay(
        job,
        ratings,
        "rating_id",
        batches,
        resolve_delivery_name(spark, folder, delivery),
    )


def stream_online_rating_features(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = BATCHES,
    delivery: str | None = None,
) -> DataFrame:
    """Emit each rating with point-in-time user and business features from earlier ratings."""
    job = online.OnlineRatingFeatures(spark, output or scratch_path(spark, "stream"))
    ratings = read_table(spark, folder, "ratings")
    return _replay(
        job,
        ratings,
        "rating_id",
        batches,
        resolve_delivery_name(spark, folder, delivery),
    )


def online_model_updates(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = 5,
    delivery: str | None = None,
) -> DataFrame:
    """Score each micro-batch of ratings with a personalized model, then train on that batch."""
    job = online.OnlineLearning(spark, output or scratch_path(spark, "stream"))
    ratings = read_table(spark, folder, "ratings")
    return _replay(
        job,
        ratings,
        "rating_id",
        batches,
        resolve_delivery_name(spark, folder, delivery),
    )


def stream_tip_counts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = BATCHES,
    delivery: str | None = None,
) -> DataFrame:
    """Incrementally update the tip and like counts for each user and business."""
    job = aggregates.TipCounts(spark, output or scratch_path(spark, "stream"))
    tips = read_table(spark, folder, "tips").drop("tip_text")
    return _replay(
        job, tips, "tipped_at", batches, resolve_delivery_name(spark, folder, delivery)
    )


def stream_daily_error(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = BATCHES,
    delivery: str | None = None,
) -> DataFrame:
    """Incrementally update daily RMSE and error buckets per model version from the serving log."""
    job = aggregates.DailyError(spark, output or scratch_path(spark, "stream"))
    served_scores = read_table(spark, folder, "served_scores")
    return _replay(
        job,
        served_scores,
        "request_id",
        batches,
        resolve_delivery_name(spark, folder, delivery),
    )


def stream_pair_scoring(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = BATCHES,
    delivery: str | None = None,
    settings: BoostingSettings = TUNED_SETTINGS,
) -> DataFrame:
    """Score incoming pairs using the model and profile features saved under ``output``.

    The first run stores the features and trains the model; later runs load both.
    """
    output = output or scratch_path(spark, "stream")
    model_path = f"{output}/model"
    feature_paths = (f"{output}/businesses", f"{output}/users")
    if RatingModel.is_saved(spark, model_path):
        store = FeatureStore(*map(spark.read.parquet, feature_paths))
    else:
        source_store = load_feature_store(spark, folder)
        store = FeatureStore(
            *map(
                replace_table,
                (source_store.businesses, source_store.users),
                feature_paths,
            )
        )
        training_df = store.attach(read_table(spark, folder, "ratings"))
        train_and_save(spark, training_df, model_path, settings)
    job = online.PairScoring(spark, output, model_path, store)
    pairs = load_pairs(spark, folder)
    return _replay(
        job, pairs, "pair_id", batches, resolve_delivery_name(spark, folder, delivery)
    )


def stream_ingest_rating_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = BATCHES,
    delivery: str | None = None,
) -> DataFrame:
    """Ingest each incoming rating file exactly once and return a per-file report."""
    lines = read_archived_lines(spark, folder, TRAIN_FEED)
    job = RatingFileIngest(spark, output or scratch_path(spark, "stream"))
    registration = register_delivery(
        job.path, resolve_delivery_name(spark, folder, delivery), [lines], batches
    )
    return with_archived_names(
        replay_files(job, lines, registration.batches, registration.fingerprint), lines
    )
