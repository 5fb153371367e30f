"""Jobs that incrementally update stored tables by merging batches into them.

A delivery is identified by its content fingerprint. To merge another delivery, run the job on a
different folder with the same ``output``. Rerun an interrupted job to resume it: batches that were
already applied are skipped with a warning. Log merges are additive, so new content in a previously
merged folder is rejected unless it is given a new ``delivery`` name.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.entities import ENTITY_KEY, ROW_KEY, unpivot_by_entity
from ratingflow.functions.profile import attribute_count
from ratingflow.incremental.deliveries import (
    resolve_delivery_name,
    fingerprint,
    register_delivery,
)
from ratingflow.incremental.dictionaries import IdDictionaries
from ratingflow.incremental.feature_tables import FeatureTables
from ratingflow.incremental.profiles import BusinessProfiles
from ratingflow.incremental.totals import ActivityTotals, RatingTotals
from ratingflow.operators.batching import hash_batch_id, range_batch_id
from ratingflow.operators.features import FEATURES
from ratingflow.sources.archive import read_archived_lines
from ratingflow.sources.feeds import BUSINESS_FEED, PROFILE_FEEDS
from ratingflow.sources.tables import read_profile_sources, read_table
from ratingflow.workspace import scratch_path

BATCHES = 3

log = logging.getLogger(__name__)


def merge_activity_totals(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = BATCHES,
    delivery: str | None = None,
) -> DataFrame:
    """Merge photo, tip and check-in counts into the stored per-business totals in batches."""
    sources = read_profile_sources(spark, folder)
    output = output or scratch_path(spark, "activity")
    totals = ActivityTotals(spark, output)
    tables = [
        sources.photos.drop("caption"),
        sources.tips.drop("tip_text"),
        sources.checkins,
    ]
    manifest = register_delivery(
        output, resolve_delivery_name(spark, folder, delivery), tables, batches
    )
    for batch_id in range(manifest.batches):
        totals.merge(
            manifest.batch_name(batch_id),
            sources.photos.where(
                hash_batch_id(["photo_id"], manifest.batches) == batch_id
            ),
            sources.tips.where(
                hash_batch_id(["user_id", "tipped_at"], manifest.batches) == batch_id
            ),
            sources.checkins.where(
                hash_batch_id([F.map_entries("time_slots")], manifest.batches)
                == batch_id
            ),
        )
    return totals.read()


def merge_rating_stats(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = BATCHES,
    delivery: str | None = None,
) -> DataFrame:
    """Merge ratings into the stored per-user and per-business statistics in batches."""
    ratings = read_table(spark, folder, "ratings")
    output = output or scratch_path(spark, "statistics")
    totals = RatingTotals(spark, output)
    manifest = register_delivery(
        output, resolve_delivery_name(spark, folder, delivery), [ratings], batches
    )
    batch_id_col = range_batch_id(ratings, "rating_id", manifest.batches)
    for batch_id in range(manifest.batches):
        totals.merge(
            manifest.batch_name(batch_id), ratings.where(batch_id_col == batch_id)
        )
    return totals.read()


def extend_id_dictionaries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Extend the stored ID dictionaries from ratings, then pairs, preserving existing codes."""
    ratings = read_table(spark, folder, "ratings")
    dictionaries = IdDictionaries(spark, output or scratch_path(spark, "dictionaries"))
    dictionaries.extend(ratings)
    existing_codes = (
        dictionaries.read()
        .join(unpivot_by_entity(ratings).distinct(), list(ENTITY_KEY), "left_semi")
        .withColumnRenamed("id_code", "earlier_code")
    )
    dictionaries.extend(read_table(spark, folder, "score_pairs"))
    return (
        dictionaries.read()
        .join(existing_codes, list(ENTITY_KEY), "left")
        .select(
            *ENTITY_KEY,
            F.isnull("earlier_code").alias("is_new"),
            "id_code",
            "earlier_code",
        )
    )


def upsert_business_profiles(
    spark: SparkSession, folder: str, output: str | None = None, delivery: str = ""
) -> DataFrame:
    """Upsert the archived business profiles into the stored table and return all profiles.

    To reapply previously merged content, pass a new ``delivery`` name.
    """
    profiles = BusinessProfiles(spark, output or scratch_path(spark, "businesses"))
    profiles.start(read_table(spark, folder, "businesses"))
    lines = read_archived_lines(spark, folder, BUSINESS_FEED)
    if not profiles.merge(delivery + fingerprint([lines]), lines):
        log.warning("the profiles in %s were applied before and are skipped", folder)
    return profiles.read().select(
        "business_id",
        "stars",
        "review_count",
        "is_open",
        "categories",
        attribute_count(F.col("attributes")).alias("attribute_count"),
        "outcome",
    )


def refresh_feature_tables(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Update the stored features of all ratings and pairs with the archived profiles and logs.

    ``is_changed`` flags rows where any feature differs from its initial value.
    """
    output = output or scratch_path(spark, "features")
    tables = FeatureTables(spark, output)
    ratings, pairs = (
        read_table(spark, folder, name) for name in ("ratings", "score_pairs")
    )
    tables.start(read_profile_sources(spark, folder), ratings, pairs)
    lines_by_feed = {
        feed: read_archived_lines(spark, folder, feed) for feed in PROFILE_FEEDS
    }
    name = resolve_delivery_name(spark, folder, delivery)
    tables.merge(
        register_delivery(output, name, list(lines_by_feed.values()), 1).fingerprint,
        lines_by_feed,
    )
    return tables.read().select(*ROW_KEY, *FEATURES, "is_changed")
