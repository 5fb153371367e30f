"""Read raw text files as rows of (file_name, position, line_text).

Sorting by ``position`` restores a file's original line order, even when Spark reads it in parallel
splits. A path can be a file, a folder of files or a glob pattern. A folder named ``file=NAME`` is
treated as one logical file stored as consecutive part files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingflow.operators.joins import balanced_join
from ratingflow.workspace import materialize

PART_FILES_FOLDER = "file"
_SPLIT_KEY = ["file_name", "split"]


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read every line of the files at ``path``, including empty lines."""
    scan = spark.read.schema("value string").text(path, recursiveFileLookup=True)
    return with_positions(_with_file_metadata(scan))


def stream_lines(spark: SparkSession, landing_path: str) -> DataFrame:
    """Stream lines from files as they arrive. Apply ``with_positions`` to each micro-batch."""
    scan = spark.readStream.schema("value string").text(
        landing_path, recursiveFileLookup=True
    )
    return _with_file_metadata(scan)


def _with_file_metadata(scan: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    split = F.struct(
        F.length(path).alias("path_length"),
        path.alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
    )
    folder = F.left(path, F.length(path) - F.length("_metadata.file_name") - 1)
    is_part_file = F.substring_index(path, "/", -2).startswith(f"{PART_FILES_FOLDER}=")
    return scan.select(
        F.when(is_part_file, folder).otherwise(path).alias("file_name"),
        split.alias("split"),
        F.col("value").alias("line_text"),
    )


def with_positions(lines: DataFrame) -> DataFrame:
    """Record the scan order in ``position``. Call this before any shuffle reorders the lines."""
    position = F.struct("split", F.monotonically_increasing_id().alias("row"))
    return lines.select("file_name", position.alias("position"), "line_text")


def mark_headers(lines: DataFrame) -> DataFrame:
    """Add ``is_header``: true for a file's first line and any duplicate of it in that file.

    The comparison ignores byte-order marks. The reader strips the BOM from the first line, but
    concatenated files can also have one before each later header.
    """
    has_splits = isinstance(lines.schema["position"].dataType, StructType)
    candidates = (
        lines.where(F.col("position.split.start") == 0) if has_splits else lines
    )
    first_lines = candidates.groupBy("file_name").agg(
        F.min_by("line_text", "position").alias("header")
    )
    return (
        balanced_join(lines, materialize(first_lines), "file_name")
        .withColumn("is_header", _strip_bom("line_text") == _strip_bom("header"))
        .drop("header")
    )


def _strip_bom(col_name: str) -> Column:
    return F.ltrim(col_name, F.lit("\N{BYTE ORDER MARK}"))


def with_line_numbers(subset: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the 1-based line number as ``line_id`` to a subset of the materialized ``lines``.

    Only one count per split is shuffled, so a large file never has to be sorted.
    """
    split = F.col("position.split")
    row_id = F.col("position.row")
    running_count = F.sum("line_count").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = (
        lines.groupBy("file_name", split.alias("split"))
        .agg(F.count("*").alias("line_count"), F.max(row_id).alias("last_row"))
        .select(*_SPLIT_KEY, (running_count - F.col("last_row")).alias("shift"))
    )
    return (
        balanced_join(subset.withColumn("split", split), offsets, _SPLIT_KEY)
        .withColumn("line_id", row_id + F.col("shift"))
        .drop("split", "shift")
    )
