"""Baseline collaborative filtering model: the global mean rating plus user and business biases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.entities import BUSINESS, USER, Entity
from ratingflow.models.rating_matrix import RatingMatrix
from ratingflow.operators.joins import balanced_join
from ratingflow.workspace import materialize

CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class BiasModel:
    """Fitted biases: ``users`` (user_id, u_offset) and ``businesses`` (business_id, b_offset)."""

    mean: float | None
    users: DataFrame
    businesses: DataFrame

    def predict(self, pairs_df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a column with the predicted rating. Unseen users and businesses have a bias of 0."""
        joined_df = balanced_join(pairs_df, self.users, USER.key)
        joined_df = balanced_join(joined_df, self.businesses, BUSINESS.key)
        filled_df = joined_df.fillna(0.0, [USER.offset, BUSINESS.offset])
        prediction = F.lit(self.mean) + F.col(USER.offset) + F.col(BUSINESS.offset)
        return filled_df.select(*pairs_df.columns, prediction.alias(output_col))


def fit_bias_model(
    ratings: RatingMatrix | DataFrame, sweeps: int = 10, damping: float = 5.0
) -> BiasModel:
    """Fit business and user biases by alternately setting them to their mean residuals.

    ``damping`` is a pseudo-count of ratings with zero residual, which shrinks the biases of ids
    with few ratings towards 0.
    """
    if sweeps < 1:
        raise ValueError("at least one sweep is needed")
    matrix = ratings if isinstance(ratings, RatingMatrix) else RatingMatrix.of(ratings)

    def compute_biases(
        entity: Entity, fixed_entity: Entity, fixed_bias_df: DataFrame | None
    ) -> DataFrame:
        cells_df, residual = matrix.cells, F.col("excess")
        if fixed_bias_df is not None:
            cells_df = balanced_join(cells_df, fixed_bias_df, fixed_entity.code)
            residual -= F.col("n") * F.col(fixed_entity.offset)
        bias = F.sum(residual) / (F.sum("n") + damping)
        return cells_df.groupBy(entity.code).agg(bias.alias(entity.offset))

    # Several sweeps share one query plan, so Spark shuffles the matrix once per entity and reuses
    # the exchange in each sweep. Materializing the biases periodically truncates plan and lineage.
    user_bias_df = None
    for sweep in range(1, sweeps + 1):
        business_bias_df = compute_biases(BUSINESS, USER, user_bias_df)
        if sweep == sweeps or sweep % CHECKPOINT_INTERVAL == 0:
            business_bias_df = materialize(business_bias_df)
        user_bias_df = compute_biases(USER, BUSINESS, business_bias_df)
    user_bias_df = matrix.with_ids(materialize(user_bias_df), USER)
    return BiasModel(
        matrix.mean, user_bias_df, matrix.with_ids(business_bias_df, BUSINESS)
    )
