"""Streaming jobs that emit features or a prediction for each incoming row.

Stateful jobs write a batch's output before updating their state. When a batch is retried after a
restart, either its output is already committed or the state is still unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.entities import ENTITY_KEY, unpivot_by_entity, pivot_by_entity
from ratingflow.functions.moments import (
    moment_statistics,
    moment_columns,
    null_safe_add,
)
from ratingflow.incremental.totals import RatingTotals
from ratingflow.models.boosted_trees import RatingModel
from ratingflow.models.online import STATE_SCHEMA, OnlineBiasModel, state_keys
from ratingflow.operators.features import FeatureStore
from ratingflow.operators.joins import balanced_join
from ratingflow.operators.timeline import running_totals
from ratingflow.sources.batch_tables import AppendTable, KeyedTable
from ratingflow.streaming.job import StreamJob
from ratingflow.workspace import materialize


class OnlineRatingFeatures(StreamJob):
    """Emits the count and mean of prior ratings for each rating's user and business.

    Batches must arrive in ascending ``rating_id`` ranges. Totals are stored in a table rather than
    in per-key state, so a batch's ratings for a single business can be split across tasks.
    """

    SCHEMA = (
        "rating_id bigint, u_seen_count bigint, u_seen_mean double, "
        "b_seen_count bigint, b_seen_mean double"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.totals = RatingTotals(spark, f"{path}/totals")
        self._output = AppendTable(spark, f"{path}/features", self.SCHEMA)

    def store(self, batch_name: str, batch_df: DataFrame) -> None:
        measures = ["rating_count", "stars_sum"]
        entity_df = unpivot_by_entity(
            batch_df, "rating_id", *moment_columns(F.col("stars"))
        )
        batch_totals_df = running_totals(
            entity_df, ENTITY_KEY, "rating_id", "rating_id", measures
        )
        prior_totals_df = self.totals.moments_for(batch_df).select(
            *ENTITY_KEY, *(F.col(name).alias(f"stored_{name}") for name in measures)
        )
        cumulative_df = balanced_join(
            batch_totals_df, prior_totals_df, ENTITY_KEY
        ).withColumns(
            {
                name: null_safe_add(F.col(name), F.col(f"stored_{name}"))
                for name in measures
            }
        )
        stats = moment_statistics()
        feature_columns = {"seen_count": stats["count"], "seen_mean": stats["mean"]}
        features_df = pivot_by_entity(cumulative_df, ["rating_id"], feature_columns)
        self._output.append(batch_name, features_df)
        self.totals.merge(batch_name, batch_df)

    def read(self) -> DataFrame:
        return self._output.read()


class OnlineLearning(StreamJob):
    """Scores each batch of ratings with the current model, then trains the model on that batch."""

    SCHEMA = "rating_id bigint, stars double, batch_no int, prediction double"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.model = KeyedTable(spark, f"{path}/model", STATE_SCHEMA, ENTITY_KEY)
        self._output = AppendTable(spark, f"{path}/predictions", self.SCHEMA)

    def store(self, batch_name: str, batch_df: DataFrame) -> None:
        if self.model.has_batch(batch_name) or batch_df.isEmpty():
            return
        model = OnlineBiasModel(
            materialize(self.model.read(matching=state_keys(batch_df)))
        )
        scored_df = model.predict(batch_df).withColumn(
            "batch_no", F.lit(self.model.batch_count())
        )
        self._output.append(batch_name, scored_df)
        self.model.upsert(batch_name, model.learn(batch_df))

    def read(self) -> DataFrame:
        return self._output.read()


class PairScoring(StreamJob):
    """Scores a stream of user-business pairs with a saved model and stored profile features."""

    SCHEMA = (
        "pair_id bigint, user_id string, business_id string, cold_user boolean, "
        "cold_business boolean, prediction double"
    )

    def __init__(
        self, spark: SparkSession, path: str, model_path: str, features: FeatureStore
    ):
        super().__init__(spark, path)
        self._model = RatingModel.load(spark, model_path)
        self._features = features
        self._output = AppendTable(spark, f"{path}/predictions", self.SCHEMA)

    def store(self, batch_name: str, batch_df: DataFrame) -> None:
        self._output.append(
            batch_name, self._model.predict(self._features.attach(batch_df))
        )

    def read(self) -> DataFrame:
        return self._output.read()
