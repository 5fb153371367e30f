"""Global running totals that avoid moving a large table into a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ratingflow.workspace import shuffle_partition_count

# Up to this many narrow rows, sorting and grouping in one task is faster than a shuffle.
SMALL_TABLE_ROWS = 20_000
RANGES_PER_TASK = 16
MAX_RANGES = 65_536

_OVERSAMPLING_FACTOR = 4
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def with_exclusive_prefix_sums(
    rows: DataFrame, order_cols: Sequence[str], **exprs: Column
) -> DataFrame:
    """Add a column for each named expression, holding its sum over all preceding rows.

    Summing a literal 1 gives a zero-based row number. ``rows`` is scanned several times, so it
    should come from a stored table without a shuffle.

    A hash-based sample provides the boundaries of similarly sized ranges. Sums are computed within
    each range and offset by the total of the preceding ranges. A skewed value, such as one in a
    third of all rows, is spread over many ranges as long as later ``order_cols`` break the ties.
    """
    range_count = min(
        RANGES_PER_TASK * shuffle_partition_count(rows.sparkSession), MAX_RANGES
    )
    if (row_count := rows.count()) <= max(SMALL_TABLE_ROWS, range_count):
        binned = rows.coalesce(1).withColumn("_range", F.spark_partition_id())
        offsets = dict.fromkeys(exprs, F.lit(0))
    else:
        sample = sample_by_hash(
            rows.select(*order_cols), F.xxhash64(*order_cols), range_count, row_count
        )
        boundaries = sample.withColumn("_range", F.spark_partition_id()).select(
            *order_cols,
            F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols)) - 1,
        )
        binned = rows.withColumn("_range", find_bin(boundaries, range_count))
        offsets = _compute_range_offsets(binned, range_count, exprs)
    range_window = Window.partitionBy("_range").orderBy(*order_cols)
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = {
        name: offsets[name] + F.coalesce(F.sum(expr).over(preceding_window), F.lit(0))
        for name, expr in exprs.items()
    }
    return binned.withColumns(prefix_sums).drop("_range")


def sample_by_hash(
    rows: DataFrame, hash_col: Column, wanted: int, row_count: int
) -> DataFrame:
    """Deterministically sample at most ``wanted`` rows, taking the lowest 64-bit ``hash_col`` values.

    Rows are filtered by hash first, so the size of the final sort doesn't grow with the table.
    """
    fraction = _OVERSAMPLING_FACTOR * wanted / max(row_count, 1)
    return (
        rows.where(hash_col / 2.0**64 + 0.5 <= fraction).orderBy(hash_col).limit(wanted)
    )


def find_bin(sample: DataFrame, bins: int) -> Column:
    """Build a binary search for the last bin that starts at or before a row, defaulting to 0.

    The last column of ``sample`` is a bin index below ``bins`` that increases with the other
    columns, which the searched rows must also have. Only each bin's minimum row is collected.
    """
    *fields, _ = sample.schema.fields
    sort_key = F.struct(*(field.name for field in fields))
    binned = sample.toDF(*(field.name for field in fields), "_bin")
    lower_bounds = dict(
        binned.groupBy("_bin")
        .agg(F.to_json(F.min(sort_key), _LOSSLESS_JSON_OPTIONS))
        .collect()
    )
    depth = max((bins - 1).bit_length(), 1)
    boundaries = ["null"]
    for bin_index in reversed(range(1 << depth)):
        boundaries.append(lower_bounds.get(bin_index, boundaries[-1]))
    lookup = F.lit(f"[{','.join(reversed(boundaries))}]")
    lookup = F.from_json(lookup, ArrayType(StructType(fields)), _LOSSLESS_JSON_OPTIONS)
    return F.aggregate(
        F.lit([1 << level for level in reversed(range(depth))]),
        F.lit(0),
        lambda index, step: F.when(
            sort_key >= lookup[index + step], index + step
        ).otherwise(index),
    )


def _compute_range_offsets(
    binned: DataFrame, count: int, exprs: dict[str, Column]
) -> dict[str, Column]:
    """Return each expression's sum over the ranges preceding a row's. Collects one row per range."""
    totals = binned.groupBy("_range").agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    by_range = {row["_range"]: row for row in totals.collect()}
    offsets = {}
    for name in exprs:
        range_sums = (
            by_range[range_id][name] if range_id in by_range else 0
            for range_id in range(count)
        )
        offsets_json = F.lit(json.dumps([0, *accumulate(range_sums)]))
        offsets[name] = F.from_json(
            offsets_json, ArrayType(totals.schema[name].dataType)
        )[F.col("_range")]
    return offsets
