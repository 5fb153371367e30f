"""Persisted rating and pair features, updated incrementally from profile and log deliveries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.entities import (
    BUSINESS,
    ENTITY_KEY,
    ROW_KEY,
    USER,
    Entity,
    union_ratings_and_pairs,
)
from ratingflow.incremental.profiles import (
    INITIAL_TABLE,
    get_latest_records,
    flag_missing_ids,
)
from ratingflow.operators.activity import (
    ACTIVITY_COUNT_COLUMNS,
    union_activity_logs,
    sum_activity_counts,
)
from ratingflow.operators.features import (
    BUSINESS_FEATURES,
    FEATURES,
    USER_FEATURES,
    FeatureStore,
    ProfileSources,
    business_profile_features,
    user_profile_features,
)
from ratingflow.operators.joins import union_all
from ratingflow.sources import feeds
from ratingflow.sources.batch_tables import AppendTable, KeyedTable
from ratingflow.sources.ingest import QUARANTINE_SCHEMA, bad_lines_from_table
from ratingflow.workspace import run_concurrently, materialize, scratch_scope

CHANGE_TOLERANCE = 1e-6

_BUSINESS_PROFILE_SCHEMA = (
    "b_stars double, b_review_count bigint, b_is_open int, b_attribute_count int, "
    "b_category_count int"
)
_USER_PROFILE_SCHEMA = (
    "u_review_count bigint, u_average_stars double, u_fans bigint, u_vote_count bigint, "
    "u_compliment_count bigint, u_friend_count int"
)
_FEATURES_SCHEMA = (
    f"struct<{_BUSINESS_PROFILE_SCHEMA}, b_photo_count bigint, b_checkin_count bigint, "
    f"b_tip_count bigint, {_USER_PROFILE_SCHEMA}, u_tip_count bigint>"
)
_ACTIVITY_SCHEMA = (
    "entity_kind string, entity_id string, photo_count bigint, tip_count bigint, "
    "checkin_count bigint"
)
_ROW_SCHEMA = (
    "row_set string, row_id bigint, user_id string, business_id string, stars double, "
    f"features {_FEATURES_SCHEMA}, starting {_FEATURES_SCHEMA}"
)
_PROFILE_KEYS = {feeds.BUSINESS_FEED: BUSINESS.key, feeds.USER_FEED: USER.key}


class FeatureTables:
    """Current and initial feature values, with one row per rating or pair.

    Activity totals are stored for every id, including ids with no profile, so earlier logs never
    need reprocessing, even for a late-arriving profile. Each table applies a delivery exactly once
    and the feature rows are updated last, so an interrupted run can be resumed by rerunning it.
    """

    def __init__(self, spark: SparkSession, path: str):
        def open_profile_table(entity: Entity, feature_schema: str) -> KeyedTable:
            schema = f"{entity.key} string, {feature_schema}"
            return KeyedTable(
                spark, f"{path}/{entity.kind}_profiles", schema, [entity.key]
            )

        self._spark = spark
        self._businesses = open_profile_table(BUSINESS, _BUSINESS_PROFILE_SCHEMA)
        self._users = open_profile_table(USER, _USER_PROFILE_SCHEMA)
        self._activity = KeyedTable(
            spark, f"{path}/activity", _ACTIVITY_SCHEMA, ENTITY_KEY
        )
        self._rows = KeyedTable(spark, f"{path}/rows", _ROW_SCHEMA, ROW_KEY)
        self.quarantine = AppendTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    def start(
        self, sources: ProfileSources, ratings: DataFrame, pairs: DataFrame
    ) -> bool:
        """Run the initial load. Returns False without reading the inputs if already loaded."""

        def build_initial_rows() -> DataFrame:
            self._take(INITIAL_TABLE, sources)
            unlabelled_pairs = pairs.withColumn("stars", F.lit(None).cast("double"))
            df = union_ratings_and_pairs(
                ratings, unlabelled_pairs, [USER.key, BUSINESS.key, "stars"]
            )
            feature_columns = dict.fromkeys(
                ("features", "starting"), F.struct(*FEATURES)
            )
            return self._store().attach(df).withColumns(feature_columns)

        with scratch_scope():
            return self._rows.apply(INITIAL_TABLE, build_initial_rows)

    def merge(self, delivery: str, lines: Mapping[feeds.Feed, DataFrame]) -> bool:
        """Merge archived lines from the five JSON feeds. Returns False if already applied.

        The latest record per id replaces its profile, and log records increment its activity
        totals. Invalid lines and profiles without an id are quarantined. Only rows whose features
        changed are written.
        """

        def parse_feed(feed: feeds.Feed) -> DataFrame:
            df = feed.parse(lines[feed])
            key = _PROFILE_KEYS.get(feed)
            return materialize(flag_missing_ids(df, key) if key else df)

        def build_changed_rows() -> DataFrame:
            parsed = dict(zip(lines, run_concurrently(self._spark, parse_feed, lines)))
            bad_lines = [bad_lines_from_table(df) for df in parsed.values()]
            self.quarantine.append(delivery, union_all(bad_lines))
            profiles = (
                get_latest_records(parsed[feed], key)
                for feed, key in _PROFILE_KEYS.items()
            )
            logs = (
                feeds.accepted_records(parsed[feed]) for feed in feeds.ACTIVITY_FEEDS
            )
            self._take(delivery, ProfileSources(*profiles, *logs))
            new_features = F.struct(*FEATURES)
            df = self._store().attach(self._rows.read())
            return df.where(new_features != F.col("features")).withColumn(
                "features", new_features
            )

        with scratch_scope():
            return self._rows.apply(delivery, build_changed_rows)

    def read(self) -> DataFrame:
        """Return each row's ids, stars (null for pairs), 15 features and ``is_changed`` flag."""
        is_changed = reduce(or_, map(_has_changed, FEATURES)).alias("is_changed")
        id_columns = (*ROW_KEY, USER.key, BUSINESS.key)
        return self._rows.read().select(*id_columns, "stars", "features.*", is_changed)

    def _take(self, delivery: str, sources: ProfileSources) -> None:
        business_activity = union_activity_logs(
            sources.photos, sources.tips, sources.checkins
        )
        user_activity = sources.tips.select(
            USER.key, F.lit(1).alias("tip_count")
        ).dropna()
        activity = union_all(
            [
                _with_entity_key(business_activity, BUSINESS),
                _with_entity_key(user_activity, USER),
            ]
        )
        updates = (
            lambda: self._businesses.upsert(
                delivery, business_profile_features(sources.businesses)
            ),
            lambda: self._users.upsert(delivery, user_profile_features(sources.users)),
            lambda: self._activity.accumulate(
                delivery, activity, sum_activity_counts()
            ),
        )
        run_concurrently(self._spark, lambda update: update(), updates)

    def _store(self) -> FeatureStore:
        def with_totals(profiles: KeyedTable, entity: Entity) -> DataFrame:
            count_aliases = {
                name: f"{entity.prefix}_{name}" for name in ACTIVITY_COUNT_COLUMNS
            }
            totals = self._activity.read().where(F.col("entity_kind") == entity.kind)
            totals = totals.withColumnsRenamed(
                {"entity_id": entity.key, **count_aliases}
            )
            return (
                profiles.read()
                .join(totals, entity.key, "left")
                .fillna(0, list(count_aliases.values()))
            )

        return FeatureStore(
            with_totals(self._businesses, BUSINESS).select(
                BUSINESS.key, *BUSINESS_FEATURES
            ),
            with_totals(self._users, USER).select(USER.key, *USER_FEATURES),
        ).materialized()


def _with_entity_key(df: DataFrame, entity: Entity) -> DataFrame:
    keyed_df = df.withColumnRenamed(entity.key, "entity_id")
    return keyed_df.withColumn("entity_kind", F.lit(entity.kind))


def _has_changed(feature: str) -> Column:
    current = F.col("features")[feature]
    initial = F.col("starting")[feature]
    return F.coalesce(
        F.abs(F.try_subtract(current, initial)) > CHANGE_TOLERANCE,
        ~current.eqNullSafe(initial),
    )
