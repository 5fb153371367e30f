"""Read and write predictions in the CSV format that downstream consumers expect."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.filesystem import HadoopPath, TemporaryFolder
from ratingflow.functions.csv_fields import split_csv_fields
from ratingflow.functions.scores import is_finite
from ratingflow.sources.outputs import check_safe_to_overwrite

# The first line of every file. Unlike the data lines, it has a space after each comma.
HEADER = "user_id, business_id, prediction"

# Write values verbatim. Spark's CSV writer requires quote, escape and comment characters,
# so use ones that cannot appear in a writable id.
_UNQUOTED_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "quote": "\r",
    "escape": "\r",
    "comment": ",",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def check_destination(spark: SparkSession, path: str, single_file: bool) -> None:
    """Raise if ``path`` is not a safe destination. Long jobs call this first to fail fast."""
    if not single_file:
        check_safe_to_overwrite(spark, path)
    elif HadoopPath(spark, path).is_folder():
        raise IsADirectoryError(f"{path} is a folder, but the output is a single file")


def write_predictions(
    predictions: DataFrame, path: str, single_file: bool = False
) -> None:
    """Write (user_id, business_id, prediction) unquoted and unrounded, replacing earlier output.

    Rows without a finite prediction are left out, as are rows with a comma or line break in an
    id, which the format cannot carry. ``path`` becomes a folder of files written in parallel, or
    with ``single_file`` one file, which one task has to write.
    """
    check_destination(predictions.sparkSession, path, single_file)
    is_writable = ~F.concat("user_id", "business_id").rlike("[,\r\n]")
    rows = (
        predictions.where(is_writable & is_finite(F.col("prediction")))
        .select("user_id", "business_id", "prediction")
        .toDF(*HEADER.split(","))
    )
    if single_file:
        _write_single_file(rows, HadoopPath(rows.sparkSession, path))
    else:
        rows.write.mode("overwrite").options(**_UNQUOTED_CSV_OPTIONS).csv(path)


def _write_single_file(rows: DataFrame, target: HadoopPath) -> None:
    with closing(TemporaryFolder(target.parent, "_staging-")) as staging:
        parts_path = staging / "parts"
        rows.repartition(1).write.options(
            maxRecordsPerFile=0, **_UNQUOTED_CSV_OPTIONS
        ).csv(str(parts_path))
        (part_name,) = (name for name in parts_path.names() if name.startswith("part-"))
        (parts_path / part_name).replace_file(target)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read predictions written by ``write_predictions``."""
    fields = split_csv_fields(F.col("value"), 3)
    return (
        spark.read.text(path)
        .where(F.col("value") != HEADER)
        .select(
            fields[0].alias("user_id"),
            fields[1].alias("business_id"),
            fields[2].cast("double").alias("prediction"),
        )
    )
