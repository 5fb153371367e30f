"""Persisted business profiles, updated by upserting new deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.sources.batch_tables import AppendTable, KeyedTable
from ratingflow.sources.feeds import BUSINESS_FEED, accepted_records
from ratingflow.sources.ingest import QUARANTINE_SCHEMA, bad_lines_from_table
from ratingflow.sources.tables import SCHEMAS
from ratingflow.workspace import materialize

INITIAL_TABLE = "start"


def flag_missing_ids(parsed_df: DataFrame, key: str) -> DataFrame:
    """Flag parsed profile lines with a null id as invalid, keeping any existing reason."""
    missing_id_reason = F.when(F.col("record")[key].isNull(), "missing_id")
    return parsed_df.withColumn("reason", F.coalesce("reason", missing_id_reason))


def get_latest_records(parsed_df: DataFrame, key: str) -> DataFrame:
    """Return the latest accepted record per key by line position, with the key column first."""
    records = accepted_records(parsed_df, "position")
    fields = F.struct(*records.drop(key, "position").columns)
    latest = F.max_by(fields, "position").alias("last")
    return records.groupBy(key).agg(latest).select(key, "last.*")


class BusinessProfiles:
    """One profile per business, with delivery lineage in ``added_by`` and ``changed_by``."""

    SCHEMA = f"{SCHEMAS['businesses']}, added_by string, changed_by string"

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, f"{path}/profiles", self.SCHEMA, ["business_id"]
        )
        self.quarantine = AppendTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    def start(self, businesses: DataFrame) -> bool:
        """Run the initial load. Returns False without writing if any batch was already applied."""
        if self._table.batch_count():
            return False
        lineage_columns = dict.fromkeys(
            ("added_by", "changed_by"), F.lit(INITIAL_TABLE)
        )
        return self._table.upsert(
            INITIAL_TABLE, businesses.withColumns(lineage_columns)
        )

    def merge(self, delivery: str, lines: DataFrame) -> bool:
        """Upsert a delivery of archived JSON lines. Returns False if already applied.

        The latest record per business overwrites every column in the feed, even with nulls. Other
        columns, such as the location, are preserved. Invalid lines and lines without an id are
        quarantined. Businesses are never deleted.
        """
        return self._table.apply(delivery, lambda: self._changes(delivery, lines))

    def _changes(self, delivery: str, lines: DataFrame) -> DataFrame:
        parsed_df = materialize(
            flag_missing_ids(BUSINESS_FEED.parse(lines), "business_id")
        )
        self.quarantine.append(delivery, bad_lines_from_table(parsed_df))
        updates_df = get_latest_records(parsed_df, "business_id")
        existing_df = self._table.read(matching=updates_df).drop(
            *updates_df.columns[1:]
        )
        return updates_df.join(existing_df, "business_id", "left").withColumns(
            {
                "added_by": F.coalesce("added_by", F.lit(delivery)),
                "changed_by": F.lit(delivery),
            }
        )

    def read(self) -> DataFrame:
        """Return the profiles with a cumulative ``outcome``: 'inserted', 'replaced' or 'kept'."""
        outcome = (
            F.when(F.col("added_by") != INITIAL_TABLE, "inserted")
            .when(F.col("changed_by") != INITIAL_TABLE, "replaced")
            .otherwise("kept")
        )
        return self._table.read().withColumn("outcome", outcome)
