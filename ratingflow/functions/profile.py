"""Feature expressions computed from a single profile or log row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# List delimiters and the compliment counter key prefix used by the profile feeds.
CATEGORY_SEPARATOR = ","
FRIEND_SEPARATOR = ", "
COMPLIMENT_PREFIX = "compliment"


def count_delimited_items(text: Column, separator: str) -> Column:
    """Count the delimited items in ``text``, including empty ones; 0 for null or empty text.

    Counts separators instead of splitting, because a list can contain thousands of items.
    """
    separator_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(separator))
    )
    item_count = (separator_bytes / len(separator.encode())).cast("int") + 1
    return F.when(text != "", item_count).otherwise(0)


def category_count(categories: Column) -> Column:
    """Count a business's categories."""
    return count_delimited_items(categories, CATEGORY_SEPARATOR)


def friend_count(friends: Column, placeholders: Sequence[str] = ()) -> Column:
    """Count a user's friends.

    Any non-empty string is counted, even the literal 'None', unless it is in ``placeholders``.
    """
    count = count_delimited_items(friends, FRIEND_SEPARATOR)
    return (
        F.when(friends.isin(*placeholders), 0).otherwise(count)
        if placeholders
        else count
    )


def attribute_count(attributes: Column) -> Column:
    """Count the keys in a map, regardless of their values; 0 for a null map."""
    return F.when(attributes.isNotNull(), F.size(attributes)).otherwise(0)


def vote_count(useful: Column, funny: Column, cool: Column) -> Column:
    """Sum the three vote counts; null if any is null or the sum overflows a bigint."""
    return F.try_add(F.try_add(useful, funny), cool)


def map_value_sum(counts: Column) -> Column:
    """Sum a map's values, treating null maps and values as 0; null on bigint overflow."""
    zero = F.lit(0).cast("bigint")
    total = F.aggregate(F.array_compact(F.map_values(counts)), zero, F.try_add)
    return F.when(counts.isNotNull(), total).otherwise(zero)


def compliment_count(counters: Column) -> Column:
    """Sum a user's compliment counters across all compliment types."""
    return map_value_sum(
        F.map_filter(counters, lambda key, _: key.startswith(COMPLIMENT_PREFIX))
    )


def account_age(member_since: Column, current_year: int) -> Column:
    """Return years since sign-up: 0 for null or empty input, null if it has no leading year."""
    signup_year = F.substring(member_since, 1, 4).try_cast("int")
    return F.when(F.coalesce(member_since, F.lit("")) == "", 0).when(
        member_since.rlike("^[0-9]{4}"), current_year - signup_year
    )
