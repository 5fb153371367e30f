"""End-to-end pipelines from raw CSV and JSON Lines files to predictions.

A data folder contains training ratings (``*train*.csv``), profiles (``business*.json``,
``user*.json``) and activity logs (``photo*.json``, ``tip*.json``, ``checkin*.json``). Each pattern
may match files or directories. A feed listed in ``path_overrides`` is read only from the paths
given there. The pairs to score are CSV files at a separate path and are never read as ratings.

Invalid lines are written to a quarantine table and excluded from all results. With ``strict``, any
invalid line fails the job before it writes other output.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ratingflow.models.boosted_trees import RatingModel, TrainingSet, fit_rating_model
from ratingflow.models.settings import TUNED_SETTINGS, BoostingSettings
from ratingflow.operators.evaluation import validation_report
from ratingflow.operators.features import FEATURES, FeatureStore, ProfileSources
from ratingflow.sources import feeds
from ratingflow.sources.feed_files import FeedPath, feed_paths
from ratingflow.sources.ingest import load_feeds
from ratingflow.sources.outputs import replace_table
from ratingflow.sources.predictions_csv import check_destination, write_predictions
from ratingflow.workspace import run_concurrently

NamedFiles = Mapping[feeds.Feed, Sequence[str]]

log = logging.getLogger(__name__)


def predict_ratings(
    spark: SparkSession,
    data_folder: str,
    pairs_path: str,
    output_path: str,
    settings: BoostingSettings = TUNED_SETTINGS,
    strict: bool = False,
    single_file: bool = False,
    path_overrides: NamedFiles | None = None,
) -> float:
    """Fit a model, write a predicted rating for every pair as CSV and return elapsed seconds.

    Invalid lines are written to ``<output_path>.quarantine``.
    """
    start_time = time.monotonic()
    check_destination(spark, output_path, single_file)
    paths = feed_paths(data_folder, pairs_path=pairs_path, named=path_overrides)
    training_df, scoring_df = _load_feature_rows(
        spark, paths, _quarantine_path(output_path), strict, output_path
    )
    model = fit_rating_model(training_df, settings)
    write_predictions(model.predict(scoring_df), output_path, single_file)
    elapsed_seconds = time.monotonic() - start_time
    log.info("wrote predictions to %s in %.1f seconds", output_path, elapsed_seconds)
    return elapsed_seconds


def validate_model(
    spark: SparkSession,
    data_folder: str,
    pairs_path: str,
    quarantine_path: str,
    settings: BoostingSettings = TUNED_SETTINGS,
    strict: bool = False,
    path_overrides: NamedFiles | None = None,
) -> DataFrame:
    """Fit a model and report its RMSE and error buckets on the labelled pairs."""
    paths = feed_paths(data_folder, pairs_path=pairs_path, named=path_overrides)
    training_df, scoring_df = _load_feature_rows(spark, paths, quarantine_path, strict)
    training_set = TrainingSet.store(
        training_df.select("stars", *FEATURES), settings.partitions
    )
    predictions = fit_rating_model(training_set, settings).predict(
        scoring_df.dropna(subset="stars")
    )
    return validation_report(predictions, training_set.rows)


def write_feature_tables(
    spark: SparkSession,
    data_folder: str,
    pairs_path: str,
    output: str,
    strict: bool = False,
    path_overrides: NamedFiles | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write ``training``, ``scoring`` and ``quarantine`` under ``output``; return the first two."""
    paths = feed_paths(data_folder, pairs_path=pairs_path, named=path_overrides)
    feature_dfs = _load_feature_rows(
        spark, paths, f"{output}/quarantine", strict, output
    )
    targets = zip(feature_dfs, (f"{output}/training", f"{output}/scoring"))
    training_df, scoring_df = run_concurrently(
        spark, lambda target: replace_table(*target), targets
    )
    return training_df, scoring_df


def train_model(
    spark: SparkSession,
    data_folder: str,
    model_path: str,
    settings: BoostingSettings = TUNED_SETTINGS,
    strict: bool = False,
    path_overrides: NamedFiles | None = None,
) -> RatingModel:
    """Fit a model on the ratings in ``data_folder`` and save it to ``model_path``."""
    RatingModel.check_destination(spark, model_path)
    paths = feed_paths(
        data_folder, (feeds.TRAIN_FEED, *feeds.PROFILE_FEEDS), named=path_overrides
    )
    (training_df,) = _load_feature_rows(
        spark, paths, _quarantine_path(model_path), strict, model_path
    )
    model = fit_rating_model(training_df, settings)
    model.save(spark, model_path)
    return model


def score_pairs(
    spark: SparkSession,
    model_path: str,
    data_folder: str,
    pairs_path: str,
    output_path: str,
    strict: bool = False,
    single_file: bool = False,
    path_overrides: NamedFiles | None = None,
) -> None:
    """Write a saved model's predictions as CSV, with features from the data folder's profiles."""
    check_destination(spark, output_path, single_file)
    model = RatingModel.load(spark, model_path)
    paths = feed_paths(data_folder, feeds.PROFILE_FEEDS, pairs_path, path_overrides)
    (scoring_df,) = _load_feature_rows(
        spark, paths, _quarantine_path(output_path), strict, output_path
    )
    write_predictions(model.predict(scoring_df), output_path, single_file)


def _quarantine_path(path: str) -> str:
    return f"{path.rstrip('/')}.quarantine"


def _load_feature_rows(
    spark: SparkSession,
    paths: Mapping[feeds.Feed, FeedPath],
    quarantine_path: str,
    strict: bool,
    *output_paths: str,
) -> list[DataFrame]:
    """Return the ratings, then the pairs, with their 15 features; omit any not in ``paths``."""
    records_by_feed = load_feeds(spark, paths, quarantine_path, strict, output_paths)
    sources = ProfileSources(
        businesses=records_by_feed[feeds.BUSINESS_FEED],
        users=records_by_feed[feeds.USER_FEED],
        photos=records_by_feed[feeds.PHOTO_FEED],
        tips=records_by_feed[feeds.TIP_FEED],
        checkins=records_by_feed[feeds.CHECKIN_FEED],
    )
    store = FeatureStore.build(sources).materialized()
    return [
        store.attach(records_by_feed[feed]).select(
            "user_id", "business_id", "stars", *FEATURES
        )
        for feed in (feeds.TRAIN_FEED, feeds.PAIRS_FEED)
        if feed in records_by_feed
    ]
