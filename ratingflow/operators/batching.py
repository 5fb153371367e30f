"""Split historical data into batches for backfills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of values sampled to estimate range boundaries.
_BOUNDARY_SAMPLE_SIZE = 2_000


def range_batch_id(df: DataFrame, order_col: str, num_batches: int) -> Column:
    """Return a batch ID that splits ``df`` into ascending ``order_col`` ranges of similar size.

    Boundaries are deterministic and independent of partitioning, so a resumed backfill gets the
    same batches. Rows with a null ``order_col`` are assigned to the first batch.
    """
    values = df.select(order_col).dropna()
    sample = values.orderBy(F.xxhash64(order_col), order_col).limit(
        _BOUNDARY_SAMPLE_SIZE
    )
    sorted_strings = F.sort_array(F.collect_list(order_col)).cast("array<string>")
    ordered = sample.agg(sorted_strings).first()[0]
    bounds = {
        ordered[len(ordered) * i // num_batches]
        for i in range(1, num_batches)
        if ordered
    }
    order_type = df.schema[order_col].dataType
    conditions = (
        F.col(order_col) >= F.lit(bound).cast(order_type) for bound in sorted(bounds)
    )
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )


def hash_batch_id(columns: Sequence[Column | str], num_batches: int) -> Column:
    """Return a hash-based batch ID for rows with no arrival order."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_batches))
