"""Field parsing for the rating CSV files. Every comma is a delimiter; quoting is not supported."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label format: an optionally signed decimal with no exponent. Surrounding spaces are allowed.
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def split_csv_fields(line: Column, num_fields: int) -> Column:
    """Return the first ``num_fields`` fields verbatim, followed by any unsplit remainder."""
    return F.split(line, ",", num_fields + 1)


def parse_strict_decimal(field: Column) -> Column:
    """Parse the field as a double, or null. Unlike a cast, this rejects 'NaN', '1e3' and '4d'."""
    return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
