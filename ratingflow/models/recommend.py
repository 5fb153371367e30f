"""Exact top-k unrated businesses per user from a factor model, without scoring every pair.

1. Score every user against a short list of likely candidates. The user's k-th best result is the
   threshold (``bar``) that any other business must exceed.
2. Group the remaining businesses by offset and factor norm, which give an upper bound on a user's
   score for any business in the group (Cauchy-Schwarz). Sort the groups by descending bound for an
   average user. A user's search ``depth`` ends at the last group that could exceed their threshold.
3. Split the ordered businesses into blocks (``shelf``). Each user is replicated once per block
   within their depth, however many groups it contains, and each block emits only its top results.

The short list, grid and block sizes affect only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.models.factorization import FactorModel
from ratingflow.operators.joins import balanced_join
from ratingflow.operators.ranking import best_per_user, without_rated
from ratingflow.workspace import materialize

SHORT_LIST_SIZE = 512
BUSINESS_BLOCK_SIZE = 32_768

_USER_BATCH_SIZE = 64

# Number of grid cells per dimension. Each is 0.05 stars wide, and the last is unbounded.
_GRID_CELL_COUNT = 32
_GRID_CELL_WIDTH = 0.05


def recommend(
    model: FactorModel,
    ratings: DataFrame,
    k: int,
    short_list_size: int = SHORT_LIST_SIZE,
    block_size: int = BUSINESS_BLOCK_SIZE,
) -> DataFrame:
    """Return each user's top ``k`` unrated businesses.

    The output columns are (user_id, list_position, business_id, score).
    """
    businesses = model.businesses.withColumn("length", _l2_norm("b_factors"))
    mean_user_norm = model.users.agg(F.avg(_l2_norm("u_factors"))).first()[0]
    mean_upper_bound = F.col("b_offset") + F.lit(mean_user_norm) * F.col("length")
    short_list = materialize(
        businesses.withColumn("promise", mean_upper_bound)
        .orderBy(F.desc("promise"), "business_id")
        .limit(max(short_list_size, k))
    )
    short_list_ids = F.broadcast(short_list.select("business_id"))
    remaining_df = businesses.join(
        short_list_ids, "business_id", "left_anti"
    ).withColumn(
        "group", _grid_cell("b_offset") * _GRID_CELL_COUNT + _grid_cell("length")
    )
    groups = materialize(
        remaining_df.groupBy("group")
        .agg(
            F.max("b_offset").alias("b_offset"),
            F.max("length").alias("length"),
            F.count("*").alias("size"),
        )
        .withColumn(
            "end", F.sum("size").over(Window.orderBy(mean_upper_bound.desc(), "group"))
        )
    )
    rating_history = (
        ratings.join(
            short_list_ids.withColumn("listed_id", F.col("business_id")),
            "business_id",
            "left",
        )
        .groupBy("user_id")
        .agg(
            F.collect_set("listed_id").alias("rated"),
            F.count_if(F.isnull("listed_id")).alias("other_ratings"),
        )
    )
    users = materialize(
        _search_short_list(
            model.users.join(rating_history, "user_id", "left"), short_list, groups, k
        )
    )
    short_list_scores = users.select(
        "user_id", "u_offset", F.inline(F.arrays_zip("business_id", "merit"))
    ).withColumn("score", F.lit(model.mean) + F.col("u_offset") + F.col("merit"))

    position = F.col("end") - 1 - F.pmod(F.xxhash64("business_id"), "size")
    ranked_businesses = remaining_df.join(
        F.broadcast(groups.select("group", "size", "end")), "group"
    ).select("business_id", "b_offset", "b_factors", position.alias("position"))
    block_scores = materialize(
        _search_business_blocks(users, ranked_businesses, model.mean, k, block_size)
    )
    candidate_ids = materialize(block_scores.select("business_id").distinct())
    candidate_ratings = balanced_join(
        ratings, candidate_ids, "business_id", "left_semi"
    )
    unrated_df = without_rated(block_scores, candidate_ratings)
    return best_per_user(
        short_list_scores.select(*unrated_df.columns).union(unrated_df), k
    )


def _search_short_list(
    users: DataFrame, short_list: DataFrame, groups: DataFrame, k: int
) -> DataFrame:
    """Find each user's top ``k`` unrated short-list businesses, threshold and search depth.

    ``merit`` holds partial scores, which omit the per-user constants (global mean and user offset).
    The threshold ``bar`` is the k-th best partial score.
    """
    # Both tables are bounded in size, so they are safe to collect and capture in the closure.
    short_list_pdf = short_list.toPandas().sort_values("business_id")
    groups_pdf = groups.toPandas()

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = pd.Index(short_list_pdf["business_id"])
        for batch in batches:
            user_factors = np.stack(batch["u_factors"])
            partial_scores = (
                short_list_pdf["b_offset"].to_numpy()
                + user_factors @ np.stack(short_list_pdf["b_factors"]).T
            )
            rated_ids = batch["rated"].reset_index(drop=True).explode().dropna()
            partial_scores[rated_ids.index, ids.get_indexer(rated_ids)] = -np.inf

            # Select the top k one at a time so that argmax breaks ties by lowest business id.
            user_idx = np.arange(len(batch))
            top_idx, top_scores = np.empty((len(batch), k), int), np.empty(
                (len(batch), k)
            )
            for rank in range(k):
                top_idx[:, rank] = best_idx = partial_scores.argmax(axis=1)
                top_scores[:, rank] = partial_scores[user_idx, best_idx]
                partial_scores[user_idx, best_idx] = -np.inf
            is_valid = np.isfinite(top_scores)

            dot_product_bounds = np.outer(
                np.linalg.norm(user_factors, axis=1), groups_pdf["length"]
            )
            may_exceed_threshold = (
                groups_pdf["b_offset"].to_numpy() + dot_product_bounds
                > top_scores[:, -1:]
            )
            yield batch[["user_id", "u_offset", "u_factors"]].assign(
                business_id=[
                    row[mask] for row, mask in zip(ids.to_numpy()[top_idx], is_valid)
                ],
                merit=[row[mask] for row, mask in zip(top_scores, is_valid)],
                bar=top_scores[:, -1],
                depth=(may_exceed_threshold * groups_pdf["end"].to_numpy()).max(
                    axis=1, initial=0
                ),
                other_ratings=batch["other_ratings"].fillna(0).astype("int64"),
            )

    return users.mapInPandas(
        search_batches,
        "user_id string, u_offset double, u_factors array<double>, business_id array<string>, "
        "merit array<double>, bar double, depth bigint, other_ratings bigint",
    )


def _search_business_blocks(
    users: DataFrame,
    ranked_businesses: DataFrame,
    mean: float | None,
    k: int,
    block_size: int,
) -> DataFrame:
    """Return each block's top (user_id, business_id, score) rows that exceed the user's threshold.

    A block's users are hashed into tiles of about ``block_size`` users to bound the task size.
    """

    def search_tile(users_pdf: pd.DataFrame, block_pdf: pd.DataFrame) -> pd.DataFrame:
        if users_pdf.empty or block_pdf.empty:
            return pd.DataFrame()
        return pd.concat(_top_k_in_block(users_pdf, block_pdf, mean, k))

    block_ids = F.sequence(F.lit(0), F.ceil(F.col("depth") / block_size) - 1)
    block_users = users.where("depth > 0").drop("business_id", "merit")
    block_users = block_users.withColumn("shelf", F.explode(block_ids))
    block_stats = block_users.groupBy("shelf").agg(
        F.ceil(F.count("*") / block_size).alias("tiles"),
        F.max("depth").alias("deepest"),
    )
    # There is only one row per block, so this is small enough to broadcast.
    block_stats = F.broadcast(materialize(block_stats))
    block_users = block_users.join(block_stats, "shelf").select(
        *block_users.columns, F.pmod(F.xxhash64("user_id"), "tiles").alias("tile")
    )
    tile_ids = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    block_businesses = (
        ranked_businesses.withColumn("shelf", F.floor(F.col("position") / block_size))
        .join(block_stats, "shelf")
        .where("position < deepest")
        .select(*ranked_businesses.columns, "shelf", tile_ids)
    )
    tiles = block_users.groupBy("shelf", "tile").cogroup(
        block_businesses.groupBy("shelf", "tile")
    )
    return tiles.applyInPandas(
        search_tile, "user_id string, business_id string, score double"
    )


def _top_k_in_block(
    users_pdf: pd.DataFrame, block_pdf: pd.DataFrame, mean: float, k: int
) -> Iterator[pd.DataFrame]:
    """Yield each user's top ``k`` candidates, plus extras to allow for dropping rated ones."""
    users_pdf = users_pdf.sort_values("depth")
    block_pdf = block_pdf.sort_values("business_id")
    ids = block_pdf["business_id"].to_numpy()
    offsets = block_pdf["b_offset"].to_numpy()
    positions = block_pdf["position"].to_numpy()
    business_factors = np.stack(block_pdf["b_factors"])
    for start in range(0, len(users_pdf), _USER_BATCH_SIZE):
        batch = users_pdf.iloc[start : start + _USER_BATCH_SIZE]
        user_factors = np.stack(batch["u_factors"])
        candidate_idx = np.flatnonzero(positions < batch["depth"].max())
        partial_scores = (
            offsets[candidate_idx] + user_factors @ business_factors[candidate_idx].T
        )
        user_idx, column_idx = np.nonzero(
            partial_scores > batch["bar"].to_numpy()[:, None]
        )
        business_idx = candidate_idx[column_idx]

        # Recompute so identical businesses tie; matmul may round identical columns differently.
        dot_products = sum(
            u[user_idx] * b[business_idx]
            for u, b in zip(user_factors.T, business_factors.T)
        )
        scores = (
            mean
            + batch["u_offset"].to_numpy()[user_idx]
            + offsets[business_idx]
            + dot_products
        )
        order = np.lexsort((business_idx, -scores, user_idx))
        ranks = np.arange(len(user_idx)) - np.searchsorted(user_idx, user_idx)
        top_idx = order[ranks < k + batch["other_ratings"].to_numpy()[user_idx]]
        yield pd.DataFrame(
            {
                "user_id": batch["user_id"].to_numpy()[user_idx[top_idx]],
                "business_id": ids[business_idx[top_idx]],
                "score": scores[top_idx],
            }
        )


def _l2_norm(column: str) -> Column:
    return F.sqrt(F.aggregate(column, F.lit(0.0), lambda acc, x: acc + x * x))


def _grid_cell(column: str) -> Column:
    return F.least(
        F.greatest(F.floor(F.col(column) / _GRID_CELL_WIDTH), F.lit(0)),
        F.lit(_GRID_CELL_COUNT - 1),
    )
