"""File-based jobs for raw files archived in the csv_lines and json_lines tables.

The files are first restored to a data folder, then read like any other raw input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions import profile
from ratingflow.models.settings import TUNED_SETTINGS, BoostingSettings
from ratingflow.operators.joins import union_all
from ratingflow.plans import raw_files
from ratingflow.sources import feeds
from ratingflow.sources.archive import (
    read_archived_lines,
    restore_data_folder,
    restored_path,
    with_archived_names,
)
from ratingflow.sources.audit import audit_files
from ratingflow.sources.feed_files import feed_paths
from ratingflow.sources.ingest import check_lines, ingest_feeds
from ratingflow.sources.predictions_csv import read_predictions
from ratingflow.workspace import scratch_path


def _ingest(
    spark: SparkSession,
    tables: str,
    wanted: Sequence[feeds.Feed],
    output: str | None,
    strict: bool,
) -> list[DataFrame]:
    paths = feed_paths(restore_data_folder(spark, tables, wanted), wanted)
    ingested_tables = ingest_feeds(
        spark, paths, output or scratch_path(spark, "tables"), strict
    )
    return list(ingested_tables.values())


def _restore_input_files(spark: SparkSession, tables: str) -> tuple[str, str]:
    """Restore the archived files and return the paths of the data folder and its pairs feed."""
    data_folder = restore_data_folder(spark, tables)
    return data_folder, feed_paths(data_folder)[feeds.PAIRS_FEED]


def ingest_ratings_csv(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the rating files into a typed table. Lines without a parseable label are invalid."""
    return _ingest(spark, folder, [feeds.TRAIN_FEED], output, strict)[0]


def ingest_pairs_csv(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the scoring pair files into a typed table, keeping labels where present."""
    return _ingest(spark, folder, [feeds.PAIRS_FEED], output, strict)[0]


def ingest_businesses_json(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load full business profiles into a table; return them with attributes reduced to a count."""
    (businesses,) = _ingest(spark, folder, [feeds.BUSINESS_FEED], output, strict)
    count = profile.attribute_count(F.col("attributes"))
    return businesses.withColumn("attribute_count", count).drop("attributes")


def ingest_users_json(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load full user profiles into a table; return them with the compliment counters summed."""
    (users,) = _ingest(spark, folder, [feeds.USER_FEED], output, strict)
    count = profile.compliment_count(F.col("counters"))
    return users.withColumn("compliment_count", count).drop("counters")


def ingest_activity_json(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the photo, tip and check-in logs into separate tables and return their union."""
    logs = _ingest(spark, folder, feeds.ACTIVITY_FEEDS, output, strict)
    entries = union_all(
        [
            log.withColumn("feed", F.lit(feed.name))
            for feed, log in zip(feeds.ACTIVITY_FEEDS, logs)
        ]
    )
    checkin_count = profile.map_value_sum(F.col("time_slots"))
    count = F.when(F.col("feed") == feeds.CHECKIN_FEED.name, checkin_count).otherwise(1)
    return entries.select(
        "feed", "business_id", "user_id", count.alias("activity_count")
    )


def validate_input_files(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Report every line that would fail a strict run, with the reason, as a pre-training check.

    The archive is validated in place so that each line is reported with its original id.
    """
    lines = {feed: read_archived_lines(spark, folder, feed) for feed in feeds.ALL_FEEDS}
    report = check_lines(lines, output or scratch_path(spark, "quarantine"), strict)
    return report.bad_lines.drop("line_text")


def audit_named_files(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate profiles, ids without a profile and training/scoring overlap per file."""
    data_folder = restore_data_folder(spark, folder)
    paths_by_feed = {
        feed: [restored_path(data_folder, feed)] for feed in feeds.ALL_FEEDS
    }
    lines = union_all(
        [read_archived_lines(spark, folder, feed) for feed in feeds.ALL_FEEDS]
    )
    return with_archived_names(audit_files(spark, paths_by_feed), lines)


def feature_tables_from_files(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the training and scoring feature tables from raw files and return their union."""
    output = output or scratch_path(spark, "features")
    tables = raw_files.write_feature_tables(
        spark, *_restore_input_files(spark, folder), output, strict
    )
    names = (feeds.TRAIN_FEED.name, feeds.PAIRS_FEED.name)
    return union_all(
        [df.select(F.lit(name).alias("feed"), "*") for name, df in zip(names, tables)]
    )


def predict_ratings_from_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: BoostingSettings = TUNED_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Run the full pipeline from raw files to a predictions CSV and return the written rows."""
    output = output or scratch_path(spark, "predictions.csv")
    raw_files.predict_ratings(
        spark, *_restore_input_files(spark, folder), output, settings, strict
    )
    return read_predictions(spark, output)


def validate_model_from_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: BoostingSettings = TUNED_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Run the full pipeline on labelled pairs and report the RMSE and error distribution."""
    quarantine = output or scratch_path(spark, "quarantine")
    return raw_files.validate_model(
        spark, *_restore_input_files(spark, folder), quarantine, settings, strict
    )
