"""Streaming ingestion of rating files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.sources.batch_tables import AppendTable
from ratingflow.sources.feeds import (
    CSV_SCHEMA,
    TRAIN_FEED,
    accepted_records,
    line_count_aggregates,
)
from ratingflow.sources.ingest import QUARANTINE_SCHEMA, bad_lines_from_files
from ratingflow.sources.lines import with_positions
from ratingflow.streaming.job import StreamJob
from ratingflow.workspace import materialize


class RatingFileIngest(StreamJob):
    """Appends each new file's valid lines to ``ratings`` and its invalid lines to ``quarantine``.

    The input is ``stream_lines`` over a landing directory. Move files there once fully written.
    """

    FILES_SCHEMA = (
        "file_name string, header_lines bigint, accepted_lines bigint, bad_lines bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.ratings = AppendTable(
            spark, f"{path}/ratings", f"{CSV_SCHEMA}, file_name string"
        )
        self.quarantine = AppendTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)
        self._files = AppendTable(spark, f"{path}/files", self.FILES_SCHEMA)

    def store(self, batch_name: str, batch_df: DataFrame) -> None:
        parsed_df = materialize(TRAIN_FEED.parse(with_positions(batch_df)))
        self.ratings.append(batch_name, accepted_records(parsed_df, "file_name"))
        self.quarantine.append(batch_name, bad_lines_from_files(parsed_df))
        self._files.append(
            batch_name, parsed_df.groupBy("file_name").agg(*line_count_aggregates())
        )

    def read(self) -> DataFrame:
        """Return the header, accepted and bad line counts and mean rating per ingested file."""
        means_df = (
            self.ratings.read()
            .groupBy("file_name")
            .agg(F.avg("stars").alias("mean_stars"))
        )
        return self._files.read().join(means_df, "file_name", "left")
