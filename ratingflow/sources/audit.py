"""Cross-file data quality checks to run on explicitly listed input files before training."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators.joins import balanced_join, union_all
from ratingflow.operators.ranking import PAIR_KEY
from ratingflow.sources import feeds
from ratingflow.sources.feed_files import BadInputError, resolve_files
from ratingflow.sources.ingest import parse_files


def audit_files(
    spark: SparkSession, paths_by_feed: Mapping[feeds.Feed, Sequence[str]]
) -> DataFrame:
    """Return one row per non-empty file with its feed, file_name and five audit counts.

    Reads only the paths listed for the seven feeds; a missing or duplicate path raises
    ``BadInputError``. Only accepted lines are counted or matched. Counts that don't apply are 0.

    * ``accepted_lines``: lines that are neither headers nor bad.
    * ``repeated_profile_lines``: profiles with a duplicate id, which cause join fan-out.
    * ``no_profile_lines``: ratings, pairs and log lines with an id that has no matching profile.
    * ``overlap_lines``: ratings that also appear in the pairs to score, and vice versa.
    * ``feature_rows``: the number of feature rows the ratings or pairs will produce.
    """
    if missing_feeds := [
        feed.name for feed in feeds.ALL_FEEDS if not paths_by_feed.get(feed)
    ]:
        raise BadInputError(f"no file is named for {', '.join(missing_feeds)}")
    parsed_feeds = parse_files(spark, resolve_files(spark, paths_by_feed))
    is_accepted = feeds.is_accepted().alias("is_accepted")
    lines = union_all(
        [df.select("*", "record.*").drop("record") for df in parsed_feeds]
    )
    lines = lines.select("feed", "file_name", is_accepted, *PAIR_KEY)

    joined = lines
    for join_key, lookup_feeds in (
        (["business_id"], [feeds.BUSINESS_FEED]),
        (["user_id"], [feeds.USER_FEED]),
        (PAIR_KEY, [feeds.TRAIN_FEED, feeds.PAIRS_FEED]),
    ):
        count_exprs = {
            f"{feed.name}_lines": F.count_if(_is_from_feeds(feed))
            for feed in lookup_feeds
        }
        key_counts = lines.where(
            F.col("is_accepted") & _is_from_feeds(*lookup_feeds)
        ).groupBy(*join_key)
        key_counts = key_counts.agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        joined = balanced_join(joined, key_counts, join_key).fillna(
            0, list(count_exprs)
        )
    totals = (
        F.sum(F.when(F.col("is_accepted"), expr.cast("long")).otherwise(0)).alias(name)
        for name, expr in _audit_count_columns().items()
    )
    return joined.groupBy("feed", "file_name").agg(*totals)


def _audit_count_columns() -> dict[str, Column]:
    """Return expressions for an accepted line's contribution to each audit count."""
    business_count = F.col("business_lines")
    user_count = F.col("user_lines")
    is_business = _is_from_feeds(feeds.BUSINESS_FEED)
    is_user = _is_from_feeds(feeds.USER_FEED)
    is_pair = _is_from_feeds(feeds.TRAIN_FEED, feeds.PAIRS_FEED)
    is_user_missing = (is_pair | _is_from_feeds(feeds.TIP_FEED)) & (user_count == 0)
    fan_out = F.greatest(business_count, F.lit(1)) * F.greatest(user_count, F.lit(1))
    return {
        "accepted_lines": F.lit(1),
        "repeated_profile_lines": is_business & (business_count > 1)
        | is_user & (user_count > 1),
        "no_profile_lines": ~is_business
        & ~is_user
        & ((business_count == 0) | is_user_missing),
        "overlap_lines": is_pair & (F.least("train_lines", "pairs_lines") > 0),
        "feature_rows": F.when(is_pair, fan_out).otherwise(0),
    }


def _is_from_feeds(*selected_feeds: feeds.Feed) -> Column:
    return F.col("feed").isin([feed.name for feed in selected_feeds])
