"""Exact Pearson similarity between businesses, computed over their common users.

This is a sparse product of the rating matrix with itself: only businesses that share a user are
paired. Most pairs have too few common users to qualify, so they are aggregated before they are
shuffled: user rating lists are partitioned by business, and a single task aggregates the pairs
between a business and all of its more popular neighbours.

The remaining cost is skew from very active users, who generate many pairs. Two techniques limit it
without dropping any ratings:

* Prefix filtering. A pair needs several common users to qualify, so each business can exclude its
  few most active raters from candidate generation and still find every neighbour through another
  user. The deferred ratings are then looked up for the candidate pairs only. A user who rated
  everything therefore generates no candidates.
* Tiling. An active user's remaining ratings are split into blocks, and each pair of blocks gets its
  own join key, so the block size bounds the work per key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.id_codes import with_surrogate_key
from ratingflow.operators.joins import balanced_join, top_n_per_group
from ratingflow.operators.ranking import latest_per_pair
from ratingflow.workspace import materialize, shuffle_partition_count

MIN_COMMON_USERS = 5
BLOCK_SIZE = 1_024
RATERS_PER_SHARD = 4_096
CO_RATINGS_PER_TASK = 500_000

_PAIR_KEYS = ("business_id", "neighbour_id")
_TARGET_FLAG_COLUMNS = ("is_wanted", "neighbour_wanted")
_SUM_COLUMNS = ("common_users", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and business, materialized for reuse."""
    return materialize(latest_per_pair(ratings, "stars", "rating_id"))


def positive_similarities(
    latest_ratings: DataFrame,
    min_common: int = MIN_COMMON_USERS,
    block_size: int = BLOCK_SIZE,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return (business_id, neighbour_id, common_users, similarity) rows in both directions.

    ``latest_ratings`` must have one row per user and business. Similarities are rounded to nine
    decimals so that equal correlations tie, and only positive ones are returned. If ``wanted`` is
    given, only rows for its ``business_id`` values are returned, and pairs of two non-target
    businesses are never generated.
    """
    active_users = (
        latest_ratings.groupBy("user_id")
        .agg(F.count("*").alias("activity"))
        .where(F.col("activity") > block_size)
    )
    ratings = balanced_join(latest_ratings, materialize(active_users), "user_id")
    active_user_ratings = ratings.where(F.col("activity").isNotNull())
    # Every business ranks users in the same order, so the last of min_common shared users is
    # never deferred by either business.
    activity_order = [F.desc("activity"), "user_id"]
    deferred_users = (
        top_n_per_group(
            active_user_ratings, "business_id", activity_order, min_common - 1, "rank"
        )
        .groupBy("business_id")
        .agg(F.collect_list("user_id").alias("aside"))
    )
    eligible = latest_ratings.groupBy("business_id").agg(F.count("*").alias("raters"))
    eligible = _with_target_flag(eligible.where(F.col("raters") >= min_common), wanted)
    businesses = with_surrogate_key(
        eligible.join(deferred_users, "business_id", "left"), "code"
    )
    businesses = businesses.withColumn("code", _ranked_code())
    prefix_ratings = balanced_join(ratings, businesses, "business_id", "inner").where(
        F.col("aside").isNull() | ~F.array_contains("aside", F.col("user_id"))
    )
    sums = _aggregate_co_ratings(
        _group_ratings_by_block(prefix_ratings, block_size), min_common
    )
    businesses = businesses.select("business_id", "is_wanted", "aside", "code")
    neighbours = businesses.toDF(
        "neighbour_id", "neighbour_wanted", "neighbour_aside", "neighbour_code"
    )
    candidates = materialize(
        balanced_join(
            balanced_join(sums, businesses, "code"), neighbours, "neighbour_code"
        )
    )
    partial_sums = candidates.where(F.col("most_aside") > 0)
    deferred_terms = _aggregate_deferred_co_ratings(partial_sums, active_user_ratings)
    both_directions = F.array(
        F.struct(*_PAIR_KEYS, "is_wanted"),
        F.struct(
            F.col("neighbour_id").alias("business_id"),
            F.col("business_id").alias("neighbour_id"),
            F.col("neighbour_wanted").alias("is_wanted"),
        ),
    )
    return (
        partial_sums.select(*deferred_terms.columns)
        .union(deferred_terms)
        .groupBy(*_PAIR_KEYS, *_TARGET_FLAG_COLUMNS)
        .agg(*_co_rating_aggregates())
        .union(
            candidates.where(F.col("most_aside") == 0).select(*deferred_terms.columns)
        )
        .withColumn("similarity", _correlation())
        .where((F.col("common_users") >= min_common) & (F.col("similarity") > 0))
        .select(F.inline(both_directions), "common_users", "similarity")
        .where("is_wanted")
        .drop("is_wanted")
    )


def nearest_neighbours(similarities: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` most similar neighbours of each business.

    Ties are broken by most common users, then by lowest id.
    """
    order = [F.desc("similarity"), F.desc("common_users"), "neighbour_id"]
    return top_n_per_group(
        similarities, "business_id", order, count, "neighbour_rank"
    ).select(
        "business_id", "neighbour_rank", "neighbour_id", "common_users", "similarity"
    )


def _with_target_flag(businesses: DataFrame, wanted: DataFrame | None) -> DataFrame:
    if wanted is None:
        return businesses.withColumn("is_wanted", F.lit(True))
    flags = wanted.select("business_id", F.lit(True).alias("is_wanted")).distinct()
    return businesses.join(flags, "business_id", "left").fillna(False, ["is_wanted"])


def _ranked_code() -> Column:
    """Set the surrogate key's high bits to sort targets first, then by ascending popularity."""
    rank = F.when(F.col("is_wanted"), 0).otherwise(64) + F.floor(F.log2("raters"))
    return F.shiftleft(rank, 56) + F.col("code")


def _group_ratings_by_block(prefix_ratings: DataFrame, block_size: int) -> DataFrame:
    """Collect each user's ratings into one array per block, sorted by ``code``."""
    num_blocks = F.ceil(F.coalesce("activity", F.lit(1)) / block_size)
    num_shards = F.ceil(F.col("raters") / RATERS_PER_SHARD)
    entry = F.struct(
        "code",
        "stars",
        "is_wanted",
        F.coalesce(F.array_size("aside"), F.lit(0)).alias("most_aside"),
        F.when(num_shards > 1, F.pmod(F.xxhash64("user_id"), num_shards)).alias(
            "shard"
        ),
    )
    return materialize(
        prefix_ratings.where(F.col("user_id").isNotNull())
        .withColumns(
            {
                "blocks": num_blocks,
                "block": F.pmod(F.xxhash64("business_id"), num_blocks),
            }
        )
        .select("user_id", "blocks", "block", entry.alias("entry"))
        .repartition("user_id", "block")
        .groupBy("user_id", "blocks", "block")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    )


def _aggregate_co_ratings(blocks: DataFrame, min_common: int) -> DataFrame:
    """Compute co-rating sums for pairs that could qualify with ``most_aside`` more common users.

    Each pair is aggregated under its lower ``code``. The raters of a very popular business are
    split into shards, whose partial sums are merged in a second aggregation.
    """
    # Exploding the arrays produces far more rows than are read, so size the partitions by output.
    num_co_ratings = blocks.agg(
        F.sum(F.pow(F.size("entries"), 2) * F.col("blocks") / 2)
    ).first()[0]
    num_partitions = max(
        shuffle_partition_count(blocks.sparkSession),
        math.ceil((num_co_ratings or 0) / CO_RATINGS_PER_TASK),
    )
    neighbour_cols = "neighbour_code", "neighbour_stars"
    tail_length = F.size(F.filter("neighbour_code", lambda code: code > F.col("code")))
    tails = (
        F.slice(name, -F.col("later"), F.col("later")).alias(name)
        for name in neighbour_cols
    )
    has_enough_users = F.col("common_users") + F.col("most_aside") >= min_common
    is_candidate = has_enough_users & ((F.col("most_aside") > 0) | (_correlation() > 0))
    return (
        _build_block_pairs(blocks)
        .select(F.inline("entries"), *neighbour_cols)
        .where(
            F.col("is_wanted") & (F.col("code") < F.element_at("neighbour_code", -1))
        )
        .withColumn("later", tail_length)
        .select("code", "shard", "most_aside", "stars", *tails)
        .repartition(num_partitions, "code", "shard")
        .select(
            "code",
            "shard",
            "most_aside",
            "stars",
            F.inline(F.arrays_zip(*neighbour_cols)),
        )
        .select("code", "shard", "most_aside", "neighbour_code", *_co_rating_terms())
        .groupBy("code", "shard", "most_aside", "neighbour_code")
        .agg(*_co_rating_aggregates())
        .where(is_candidate | F.col("shard").isNotNull())
        .groupBy("code", "most_aside", "neighbour_code")
        .agg(*_co_rating_aggregates())
        .where(is_candidate)
    )


def _build_block_pairs(blocks: DataFrame) -> DataFrame:
    """Pair each block's ``entries`` with the codes and stars of every block of the same user."""
    neighbour_cols = [
        F.col(f"entries.{name}").alias(f"neighbour_{name}")
        for name in ("code", "stars")
    ]
    multi_block = blocks.where("blocks > 1")
    block_index = F.expr("explode(sequence(0, blocks - 1))")
    left = multi_block.select("user_id", "block", block_index.alias("other"), "entries")
    right = multi_block.withColumnRenamed("block", "other").select(
        "user_id", block_index.alias("block"), "other", *neighbour_cols
    )
    join_keys = ["user_id", "block", "other"]
    num_partitions = shuffle_partition_count(blocks.sparkSession)
    tiled = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    single_block = blocks.where("blocks = 1").repartition(num_partitions, "user_id")
    return single_block.select("entries", *neighbour_cols).unionByName(
        tiled.drop(*join_keys)
    )


def _aggregate_deferred_co_ratings(
    pairs: DataFrame, active_user_ratings: DataFrame
) -> DataFrame:
    """Return each pair's co-rating terms for the users deferred by either business."""
    stars = active_user_ratings.select("user_id", "business_id", "stars")
    deferred_ids = F.array_union("aside", "neighbour_aside")
    users = pairs.select(
        *_PAIR_KEYS, *_TARGET_FLAG_COLUMNS, F.explode(deferred_ids).alias("user_id")
    )
    business_ratings = balanced_join(users, stars, ["user_id", "business_id"], "inner")
    neighbour_stars = stars.toDF("user_id", "neighbour_id", "neighbour_stars")
    co_ratings = balanced_join(
        business_ratings, neighbour_stars, ["user_id", "neighbour_id"], "inner"
    )
    return co_ratings.select(*_PAIR_KEYS, *_TARGET_FLAG_COLUMNS, *_co_rating_terms())


def _co_rating_terms() -> list[Column]:
    x, y = F.col("stars"), F.col("neighbour_stars")
    return [
        term.alias(name)
        for term, name in zip((F.lit(1), x, y, x * x, y * y, x * y), _SUM_COLUMNS)
    ]


def _co_rating_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]


def _correlation() -> Column:
    """Compute the Pearson correlation from the sums, or null if either side has zero variance."""
    n, x, y, xx, yy, xy = (F.col(name) for name in _SUM_COLUMNS)
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    coefficient = (n * xy - x * y) / F.sqrt(scaled_var_x * scaled_var_y)
    return F.when((scaled_var_x > 0) & (scaled_var_y > 0), F.round(coefficient, 9))
