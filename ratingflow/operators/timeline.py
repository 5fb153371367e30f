"""Point-in-time running totals that avoid sorting a skewed key's full history in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from ratingflow.functions.moments import null_safe_add
from ratingflow.operators.joins import union_all
from ratingflow.workspace import materialize, shuffle_partition_count

SLICES_PER_TASK = 16
MAX_SLICES = 65_536

_MIN_TIME = -(2**63)


def totals_as_of(
    queries: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: str,
    measures: Sequence[str],
) -> DataFrame:
    """For each query row, sum ``measures`` over strictly earlier events with the same key.

    Both inputs must have the ``keys``, ``time`` and ``row_id`` columns. If the queries are the
    events themselves, ``running_totals`` gives the same result while processing half the rows.
    """
    timeline = union_all(
        [
            queries.withColumn("_is_probe", F.lit(True)),
            events.select(*keys, time, row_id, *measures),
        ]
    )
    totals = running_totals(timeline, keys, time, row_id, measures)
    return totals.where("_is_probe").select(*queries.columns, *measures)


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: str,
    measures: Sequence[str],
) -> DataFrame:
    """Replace each measure with its sum over the key's strictly earlier rows, or null if none.

    ``time`` is a timestamp or integer column. Rows with a null time neither contribute to nor
    receive a total. ``row_id`` only needs to be unique per key and time. ``rows`` is computed once.

    Skewed keys are split into time slices with similar row counts. A row's total is the running
    total within its slice plus the totals of all preceding slices, so the slice boundaries do not
    affect the result.
    """
    masked_measures = {
        name: F.when(F.col(time).isNotNull(), F.col(name)) for name in measures
    }
    timeline = materialize(
        rows.withColumns({**masked_measures, "_tick": _time_as_integer(rows, time)})
    )
    sliced = with_slices(timeline, keys, "_tick", row_id)
    offset_window = _preceding_window("_slice", *keys)
    slice_offsets = (
        sliced.where("_is_cut")
        .groupBy(*keys, "_slice")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *keys,
            "_slice",
            *(
                F.sum(name).over(offset_window).alias(f"_carried_{name}")
                for name in measures
            ),
        )
    )
    # Leading with a hash lets the sort resolve most comparisons without comparing the keys.
    partition_cols = [*keys, "_slice", "_part"]
    slice_window = _preceding_window(
        "_tick", F.xxhash64(*partition_cols), *partition_cols
    )
    totals = {
        name: null_safe_add(F.col(name), F.col(f"_carried_{name}")) for name in measures
    }
    # Safe to broadcast: at most three offset rows per boundary, and the boundary count is capped.
    return (
        sliced.withColumns({name: F.sum(name).over(slice_window) for name in measures})
        .join(F.broadcast(slice_offsets), [*keys, "_slice"], "left")
        .withColumns(totals)
        .select(*rows.columns)
    )


def with_slices(
    rows: DataFrame, keys: Sequence[str], time: str, row_id: str
) -> DataFrame:
    """Add a time-ordered ``_slice`` index, a ``_part`` salt and an ``_is_cut`` flag for split keys.

    ``time`` is an integer column, and nulls sort first. Each boundary time gets its own slice,
    salted into one part per boundary at that time, so even rows with identical times can be
    distributed across tasks.
    """
    num_slices = min(
        SLICES_PER_TASK * shuffle_partition_count(rows.sparkSession), MAX_SLICES
    )
    max_boundaries = 2 * num_slices - 1
    row_time = F.coalesce(time, F.lit(_MIN_TIME))

    # Sample boundaries by row hash, so each key gets them in proportion to its row count regardless
    # of time skew, and a retried task selects the same ones.
    row_hash = F.xxhash64(*keys, time, row_id)
    boundaries = (
        rows.where(F.pmod(row_hash, F.lit(rows.count() // num_slices + 1)) == 0)
        .select(*keys, time, row_hash.alias("_hash"))
        .orderBy("_hash", *keys, time)
        .limit(max_boundaries)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(row_time)).alias("_cuts"))
    )
    with_positions = rows.join(
        F.broadcast(materialize(boundaries)), list(keys), "left"
    ).withColumns(
        {
            "_before": _count_passed_boundaries(
                lambda bound: bound < row_time, max_boundaries
            ),
            "_through": _count_passed_boundaries(
                lambda bound: bound <= row_time, max_boundaries
            ),
        }
    )
    left_index = F.col("_before")
    right_index = F.col("_through")
    return with_positions.select(
        *rows.columns,
        (left_index + right_index).alias("_slice"),
        F.pmod(F.hash(row_id), F.greatest(right_index - left_index, F.lit(1))).alias(
            "_part"
        ),
        F.isnotnull("_cuts").alias("_is_cut"),
    )


def _count_passed_boundaries(
    predicate: Callable[[Column], Column], max_boundaries: int
) -> Column:
    """Count the key's leading sorted boundaries that satisfy ``predicate``, using binary search.

    The search loops within a single expression. With one column per step, the optimizer would
    inline the steps into each other and the plan would grow exponentially with the step count.
    """

    def advance(position: Column, stride: Column) -> Column:
        candidate = position + stride
        return F.when(predicate(F.get("_cuts", candidate - 1)), candidate).otherwise(
            position
        )

    strides = F.lit([2**step for step in reversed(range(max_boundaries.bit_length()))])
    return F.when(F.isnull("_cuts"), 0).otherwise(
        F.aggregate(strides, F.lit(0), advance)
    )


def _time_as_integer(rows: DataFrame, time: str) -> Column:
    """Convert ``time`` to a long, so a range frame can end exactly one unit before a row."""
    data_type = rows.schema[time].dataType
    if isinstance(data_type, IntegralType):
        return F.col(time).cast("long")
    if isinstance(data_type, TimestampType):
        return F.unix_micros(time)
    # Unlike timestamp_diff, subtraction does not depend on the session time zone.
    seconds = (F.col(time) - F.lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(19,6)"
    )
    return (seconds * 1_000_000).cast("long")


def _preceding_window(order_col: str, *keys: str | Column) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
