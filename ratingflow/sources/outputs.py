"""Helpers for safely overwriting previous output."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ratingflow.filesystem import HadoopPath

_SPARK_OUTPUT_PREFIXES = (
    "part-",
    "_SUCCESS",
    "_temporary",
    "__magic",
    ".spark-staging",
)


def check_safe_to_overwrite(
    spark: SparkSession, path: str, allowed_names: Collection[str] = ()
) -> None:
    """Raise if ``path`` is a file or contains anything besides Spark output and ``allowed_names``.

    Spark's overwrite mode clears the whole folder, so a mistyped path could delete input data.
    """
    location = HadoopPath(spark, path)
    if location.exists() and not location.is_folder():
        raise FileExistsError(f"{path} is a file, but the output is a folder")
    for name in location.names():
        if name not in allowed_names and not name.startswith(_SPARK_OUTPUT_PREFIXES):
            raise FileExistsError(f"{path} holds {name}, which is not earlier output")


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting previous output, and return the written table."""
    spark = rows.sparkSession
    check_safe_to_overwrite(spark, path)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
