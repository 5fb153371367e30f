"""Read and restore raw files archived as tables of (line_id, feed, file_name, line_text)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.sources.feeds import ALL_FEEDS, CsvFeed, Feed
from ratingflow.sources.lines import PART_FILES_FOLDER
from ratingflow.sources.tables import read_table
from ratingflow.workspace import run_concurrently, scratch_path


def read_archived_lines(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's lines in its parser's input schema, using the line id as ``position``."""
    table = read_table(
        spark, folder, "csv_lines" if isinstance(feed, CsvFeed) else "json_lines"
    )
    return table.where(F.col("feed") == feed.name).select(
        "file_name", F.col("line_id").alias("position"), "line_text"
    )


def _restored_file_name(file_name: Column) -> Column:
    """Build a unique, recognizable name for a restored file that is valid on any file system."""
    sanitized_name = F.left(
        F.regexp_replace(file_name, "[^A-Za-z0-9.-]", "_"), F.lit(100)
    )
    return F.concat_ws("-", F.md5(file_name), sanitized_name)


def restore_files(
    lines: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write archived lines as text files, partitioned by ``partition_cols``.

    Lines are range-partitioned, so even a large file is written in parallel, as part files.
    """
    all_partition_cols = [*partition_cols, PART_FILES_FOLDER]
    (
        lines.withColumn(PART_FILES_FOLDER, _restored_file_name(F.col("file_name")))
        .repartitionByRange(*all_partition_cols, "position")
        .sortWithinPartitions(*all_partition_cols, "position")
        .select(*all_partition_cols, "line_text")
        .write.partitionBy(*all_partition_cols)
        .text(path)
    )


def with_archived_names(report: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace each restored path in a per-file report with the archived file name."""
    name_lookup = lines.select("file_name").distinct()
    name_lookup = name_lookup.withColumn(
        "stored", _restored_file_name(F.col("file_name"))
    )
    restored_name = F.substring_index("file_name", f"/{PART_FILES_FOLDER}=", -1)
    keyed_report = report.withColumn("stored", restored_name).drop("file_name")
    return keyed_report.join(name_lookup, "stored").select(*report.columns)


def restore_data_folder(
    spark: SparkSession, folder: str, feeds: Sequence[Feed] = ALL_FEEDS
) -> str:
    """Restore the archived feeds to a new data folder and return its path."""
    data_folder = scratch_path(spark, "data")

    def restore_feed(feed: Feed) -> None:
        restore_files(
            read_archived_lines(spark, folder, feed), restored_path(data_folder, feed)
        )

    run_concurrently(spark, restore_feed, feeds)
    return data_folder


def restored_path(data_folder: str, feed: Feed) -> str:
    """Return the path of a feed's subfolder within a restored data folder."""
    return f"{data_folder}/{feed.pattern.replace('*', '')}"
