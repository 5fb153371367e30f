"""Count, sum and sum of squares: additive aggregates for the mean and standard deviation.

Moments from separate batches or time windows are merged by addition. Sums of whole and half stars
are exact in double precision, so the result doesn't depend on how the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MOMENT_COLUMNS = ("rating_count", "stars_sum", "stars_square_sum")


def moment_columns(stars: Column) -> list[Column]:
    """Return the moment columns for a single rating."""
    values = (F.lit(1).cast("bigint"), stars, stars * stars)
    return [value.alias(name) for value, name in zip(values, MOMENT_COLUMNS)]


def sum_moments() -> list[Column]:
    """Return aggregate expressions that sum the moment columns."""
    return [F.sum(name).alias(name) for name in MOMENT_COLUMNS]


def null_safe_add(left: Column, right: Column) -> Column:
    """Add two partial sums, treating null as a sum over no rows."""
    return F.coalesce(left + right, left, right)


def moment_statistics() -> dict[str, Column]:
    """Return count, mean and population standard deviation (0, null, null with no ratings)."""
    count, total, sum_squares = (F.col(name) for name in MOMENT_COLUMNS)
    scaled_stddev = F.sqrt(F.greatest(count * sum_squares - total * total, F.lit(0.0)))
    return {
        "count": F.coalesce(count, F.lit(0)),
        "mean": F.try_divide(total, count),
        "stddev": F.try_divide(scaled_stddev, count),
    }
