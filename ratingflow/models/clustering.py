"""K-means clustering of feature rows, used as an extra feature or for a per-cluster ensemble."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.models.boosted_trees import RatingModel, TrainingSet, fit_rating_model
from ratingflow.models.settings import TUNED_SETTINGS, BoostingSettings
from ratingflow.operators.features import FEATURES
from ratingflow.operators.joins import union_all
from ratingflow.operators.scaling import FeatureRanges
from ratingflow.workspace import run_concurrently, materialize

# K-means converges once no centroid moves by more than 0.1% of a feature's range.
_CONVERGENCE_PARAMS = {"tol": 1e-3, "maxIter": 50}
_NUM_SEEDS = 3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureClusters:
    """K-means centroids over min-max scaled features, with missing values imputed as 0."""

    ranges: FeatureRanges
    means: KMeansModel

    @classmethod
    def learn(
        cls, training: TrainingSet, cluster_count: int, seed: int = 42
    ) -> FeatureClusters:
        """Fit ``cluster_count`` non-empty clusters.

        If a cluster is empty, retry with another seed. The cluster count is reduced only when
        every attempt fails, which is unavoidable if there are too few distinct rows.
        """
        ranges = FeatureRanges.learn(training.rows, FEATURES)
        points_df = _with_scaled_features(training.rows, ranges).select("_point")
        estimator = KMeans(
            featuresCol="_point",
            predictionCol="cluster_id",
            k=cluster_count,
            **_CONVERGENCE_PARAMS,
        )
        for attempt in range(_NUM_SEEDS):
            clusters = cls(ranges, estimator.setSeed(seed + attempt).fit(points_df))
            non_empty_count = sum(size > 0 for size in clusters.sizes)
            if non_empty_count == cluster_count:
                return clusters
        log.warning(
            "the rows fill only %d of %d clusters", non_empty_count, cluster_count
        )
        return (
            clusters
            if all(clusters.sizes)
            else cls.learn(training, non_empty_count, seed)
        )

    @property
    def sizes(self) -> list[int]:
        """The number of training rows in each cluster."""
        return self.means.summary.clusterSizes[: len(self.means.clusterCenters())]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest centroid and the ``squared_distance`` to it."""
        centroids = F.lit(
            [centroid.tolist() for centroid in self.means.clusterCenters()]
        )
        squared_diffs = (
            f"pow(_scaled[{i}] - _centre[{i}], 2)" for i in range(len(FEATURES))
        )
        return (
            self.means.transform(_with_scaled_features(df, self.ranges))
            .withColumn("_centre", centroids[F.col("cluster_id")])
            .select(
                *df.columns,
                "cluster_id",
                F.expr(" + ".join(squared_diffs)).alias("squared_distance"),
            )
        )


def _with_scaled_features(df: DataFrame, ranges: FeatureRanges) -> DataFrame:
    scaled = F.array(
        *(F.coalesce(ranges.scaled(name), F.lit(0.0)) for name in FEATURES)
    )
    return df.withColumn("_scaled", scaled).withColumn(
        "_point", array_to_vector("_scaled")
    )


@dataclass(frozen=True)
class ClusterEnsemble:
    """One rating model per cluster. Each row is scored by the model of its nearest centroid."""

    clusters: FeatureClusters
    models: Sequence[RatingModel]

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        cluster_count: int,
        settings: BoostingSettings = TUNED_SETTINGS,
    ) -> ClusterEnsemble:
        """Form up to ``cluster_count`` clusters and fit a model on all rows of each."""
        clusters = FeatureClusters.learn(training, cluster_count, settings.seed)
        clustered_training = TrainingSet.store(
            clusters.assign(training.rows), settings.partitions
        )

        def fit_cluster_model(cluster_id: int) -> RatingModel:
            return fit_rating_model(
                clustered_training.where(F.col("cluster_id") == cluster_id), settings
            )

        spark = training.rows.sparkSession
        return cls(
            clusters,
            run_concurrently(spark, fit_cluster_model, range(len(clusters.sizes))),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``cluster_id``, the cluster's size as ``cluster_rows``, and ``prediction``."""
        clustered_df = materialize(self.clusters.assign(df))
        scored_dfs = [
            model.predict(clustered_df.where(F.col("cluster_id") == cluster_id))
            for cluster_id, model in enumerate(self.models)
        ]
        sizes = F.lit(self.clusters.sizes).cast("array<bigint>")
        return union_all(scored_dfs).withColumn(
            "cluster_rows", sizes[F.col("cluster_id")]
        )
