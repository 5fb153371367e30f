"""An online bias model, updated one batch of ratings at a time without reprocessing history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.entities import BUSINESS, ENTITY_KEY, USER, Entity, unpivot_by_entity
from ratingflow.operators.joins import balanced_join, build_label_grid, union_all
from ratingflow.workspace import materialize

STATE_SCHEMA = "entity_kind string, entity_id string, rating_count bigint, total double"
OVERALL_KIND = "overall"


def state_keys(ratings: DataFrame) -> DataFrame:
    """Return the keys of the state rows needed to score and train on these ratings."""
    return unpivot_by_entity(ratings).unionByName(_overall_key(ratings))


def _overall_key(df: DataFrame) -> DataFrame:
    return build_label_grid(df.sparkSession, entity_kind=[OVERALL_KIND], entity_id=[""])


class OnlineBiasModel:
    """Predicts the global mean rating plus a user offset and a business offset.

    ``state`` has one row per user and per business with the count and sum of its residuals, and
    one 'overall' row with the count and sum of all ratings. Only the rows identified by
    ``state_keys`` for the current batch are required.
    """

    def __init__(self, state: DataFrame, damping: float = 3.0):
        self._state = state
        self._damping = damping
        overall_row = (
            self._rows_of(OVERALL_KIND).select("rating_count", "total").first()
        )
        self._count, self._total = overall_row or (0, 0.0)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction``. Unseen ids get a zero offset; only an empty model predicts null."""
        mean = F.lit(self._total / self._count if self._count else None)
        offsets = self._with_offset(pairs, self._rows_of(USER.kind), USER)
        offsets = self._with_offset(offsets, self._rows_of(BUSINESS.kind), BUSINESS)
        prediction = mean + F.col(USER.offset) + F.col(BUSINESS.offset)
        return offsets.select(*pairs.columns, prediction.alias("prediction"))

    def learn(self, ratings: DataFrame) -> DataFrame:
        """Return the state after a non-empty batch, updating the mean, businesses, then users."""
        batch_count, batch_total = ratings.agg(F.count("*"), F.sum("stars")).first()
        count = self._count + batch_count
        total = self._total + batch_total
        overall_state = _overall_key(ratings).withColumns(
            {"rating_count": F.lit(count), "total": F.lit(total)}
        )
        centred_df = ratings.withColumn("excess", F.col("stars") - total / count)
        business_state = materialize(
            self._advance(centred_df, BUSINESS, self._rows_of(USER.kind), USER)
        )
        return union_all(
            [
                overall_state,
                business_state,
                self._advance(centred_df, USER, business_state, BUSINESS),
            ]
        )

    def _advance(
        self,
        centred_df: DataFrame,
        entity: Entity,
        other_state: DataFrame,
        other_entity: Entity,
    ) -> DataFrame:
        """Return ``entity``'s state updated with the residuals net of ``other_entity``'s offsets."""
        residuals = self._with_offset(centred_df, other_state, other_entity).select(
            F.lit(entity.kind).alias("entity_kind"),
            F.col(entity.key).alias("entity_id"),
            F.lit(1).alias("rating_count"),
            (F.col("excess") - F.col(other_entity.offset)).alias("total"),
        )
        return (
            residuals.unionByName(self._rows_of(entity.kind))
            .groupBy(*ENTITY_KEY)
            .agg(
                F.sum("rating_count").alias("rating_count"),
                F.sum("total").alias("total"),
            )
        )

    def _rows_of(self, kind: str) -> DataFrame:
        return self._state.where(F.col("entity_kind") == kind)

    def _with_offset(
        self, df: DataFrame, entity_state: DataFrame, entity: Entity
    ) -> DataFrame:
        offsets = entity_state.select(
            F.col("entity_id").alias(entity.key),
            (F.col("total") / (F.col("rating_count") + self._damping)).alias(
                entity.offset
            ),
        )
        return balanced_join(df, offsets, entity.key).fillna(0.0, [entity.offset])
