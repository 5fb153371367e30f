"""The rating model: gradient-boosted regression trees over feature columns."""

from __future__ import annotations

import json
import logging
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from threading import Lock

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.filesystem import HadoopPath
from ratingflow.functions.scores import is_finite
from ratingflow.models.binned_rows import BinnedRows, BinningSettings
from ratingflow.models.block_boosting import MAX_BINS, MAX_DEPTH, fit_boosted_trees
from ratingflow.models.settings import TUNED_SETTINGS, BoostingSettings
from ratingflow.models.tree_files import to_mllib_model
from ratingflow.operators.features import FEATURES
from ratingflow.sources.outputs import check_safe_to_overwrite
from ratingflow.workspace import cache_room, materialize, release

ROWS_PER_PARTITION = 500_000
LARGE_FIT_ROWS = 500_000

_FEATURES_COLUMN = "_features"
_VALIDATION_COLUMN = "_held_back"
_MANIFEST = "manifest.json"
_ARTIFACT_NAMES = (_MANIFEST, "data", "metadata", "treesMetadata")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelInputs:
    """The model's ordered feature columns and their missing-value encoding.

    MLlib's trees do not support missing values, so these are replaced with a sentinel below all
    real values, which a single split can separate from 0. ``categories`` maps each categorical
    feature to its cardinality.
    """

    features: Sequence[str] = FEATURES
    categories: Mapping[str, int] = field(default_factory=dict)
    missing_value: float = -1e30

    def plus(self, *features: str, **categories: int) -> ModelInputs:
        """Return a copy with the given numeric and categorical features appended."""
        names = (*self.features, *features, *categories)
        return ModelInputs(names, {**self.categories, **categories}, self.missing_value)

    def assemble(
        self, rows: DataFrame, output_column: str = _FEATURES_COLUMN
    ) -> DataFrame:
        """Add a feature vector column, preserving all existing rows and columns."""
        # Fitting scans the input three times, and VectorAssembler would dominate each scan's cost.
        vector = array_to_vector(F.array(*map(self.encoded, self.features)))
        return rows.select(
            "*", vector.alias(output_column, metadata={"ml_attr": self._attributes()})
        )

    def encoded(self, feature: str) -> Column:
        value = F.col(feature).cast("double")
        if feature in self.categories:
            return value
        return F.when(is_finite(value), value).otherwise(self.missing_value)

    def _attributes(self) -> dict[str, object]:
        """Build the vector metadata that MLlib uses to identify categorical features."""
        attributes = defaultdict(list)
        for index, name in enumerate(self.features):
            attribute = {"idx": index, "name": name}
            if name in self.categories:
                attributes["nominal"].append(
                    {**attribute, "num_vals": self.categories[name]}
                )
            else:
                attributes["numeric"].append(attribute)
        return {"attrs": attributes, "num_attrs": len(self.features)}


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows checkpointed to shared storage for reuse across model fits.

    Training samples rows by their position within a partition. Partitioning and ordering depend
    only on row values, so the same data gives the same model regardless of file or core count.
    """

    rows: DataFrame
    row_count: int
    _binned: dict[tuple, BinnedRows] = field(
        default_factory=dict, init=False, compare=False
    )
    _binning: Lock = field(default_factory=Lock, init=False, compare=False)

    @classmethod
    def store(cls, rows: DataFrame, partitions: int) -> TrainingSet:
        """Checkpoint ``rows`` in sorted hash partitions, distributing duplicates round-robin.

        Each training task holds a whole partition, so ``partitions`` is increased if needed to
        keep the partition size to ``ROWS_PER_PARTITION``.
        """
        input_df = materialize(rows)
        row_count = input_df.count()
        partitions = max(partitions, math.ceil(row_count / ROWS_PER_PARTITION))
        key_columns = _comparable_values(input_df)
        copies = F.col("_copies")
        salt = F.col("_turn")
        partition_count = F.lit(partitions)
        copies_per_partition = F.ceil((copies - salt) / partitions).cast("int")
        partitioned_df = (
            input_df.groupBy(*input_df.columns)
            .agg(F.count("*").alias("_copies"))
            .withColumn(
                "_turn",
                F.explode(F.sequence(F.lit(0), F.least(copies, partition_count) - 1)),
            )
            .withColumn("_hash", F.hash(*key_columns))
            .repartitionById(
                partitions, F.pmod(F.col("_hash") + salt, partition_count).cast("int")
            )
            .sortWithinPartitions("_hash", *key_columns)
            .withColumn(
                "_copy", F.explode(F.array_repeat(F.lit(True), copies_per_partition))
            )
        )
        checkpointed_df = partitioned_df.select(*input_df.columns).checkpoint()
        release(input_df)
        return cls(checkpointed_df, row_count)

    def where(self, condition: Column) -> TrainingSet:
        filtered_df = self.rows.where(condition)
        return TrainingSet(filtered_df, filtered_df.count())

    def binned(self, inputs: ModelInputs, settings: BoostingSettings) -> BinnedRows:
        """Return binned row blocks, cached across fits with the same binning and sampling settings.

        Features are binned independently, so fits on a subset of the features reuse the cache too.
        """
        default_features = [name for name in FEATURES if name in self.rows.columns]
        all_features = tuple(dict.fromkeys([*default_features, *inputs.features]))
        binning = BinningSettings.of(settings)
        cache_key = binning, inputs.missing_value, all_features
        with self._binning:
            if cache_key not in self._binned:
                values = [inputs.encoded(name) for name in all_features]
                self._binned[cache_key] = BinnedRows.store(
                    self.rows, self.row_count, values, binning
                )
        return self._binned[cache_key].select(
            [all_features.index(name) for name in inputs.features]
        )

    def mean_stars(self) -> Column:
        """Return the mean rating as a scalar subquery, for use as a baseline prediction."""
        return self.rows.agg(F.avg("stars")).scalar()


def _comparable_values(rows: DataFrame) -> list[Column]:
    """Return the columns sorted by name, with doubles cast to float.

    The cast drops the low-order bits of a mean, which depend on summation order.
    """
    return [
        F.col(name).cast("float") if dtype == "double" else F.col(name)
        for name, dtype in sorted(rows.dtypes)
    ]


@dataclass(frozen=True)
class RatingModel:
    """A fitted GBT model with the inputs and settings needed to apply it reproducibly."""

    trees: GBTRegressionModel
    inputs: ModelInputs
    settings: BoostingSettings

    def predict(self, rows: DataFrame, column: str = "prediction") -> DataFrame:
        """Add the predicted rating to feature rows, without rounding or clipping."""
        scored_df = self.trees.transform(self.inputs.assemble(rows))
        return scored_df.drop(_FEATURES_COLUMN).withColumnRenamed(
            self.trees.getPredictionCol(), column
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain, in input order."""
        return dict(
            zip(self.inputs.features, self.trees.featureImportances.toArray().tolist())
        )

    def rmse_by_tree_count(self, labelled_df: DataFrame) -> list[float | None]:
        """Compute the RMSE after each boosting iteration in one pass; all None for empty input."""
        if labelled_df.isEmpty():
            return [None] * self.trees.getNumTrees
        mse_values = self.trees.evaluateEachIteration(
            self.inputs.assemble(labelled_df), "squared"
        )
        return [math.sqrt(mse) for mse in mse_values]

    @staticmethod
    def check_destination(spark: SparkSession, path: str) -> None:
        """Raise if ``path`` contains anything but a saved model. Jobs call this before fitting."""
        check_safe_to_overwrite(spark, path, _ARTIFACT_NAMES)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees and a JSON manifest, overwriting any existing model at ``path``.

        The manifest is written last, so a partially saved model cannot be loaded.
        """
        self.check_destination(spark, path)
        self.trees.write().overwrite().save(path)
        manifest = {"inputs": asdict(self.inputs), "settings": asdict(self.settings)}
        HadoopPath(spark, f"{path}/{_MANIFEST}").write_text(
            json.dumps(manifest, indent=2)
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return HadoopPath(spark, f"{path}/{_MANIFEST}").exists()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        manifest = json.loads(HadoopPath(spark, f"{path}/{_MANIFEST}").read_text())
        inputs = {
            **manifest["inputs"],
            "features": tuple(manifest["inputs"]["features"]),
        }
        trees = GBTRegressionModel.load(path)
        return cls(
            trees, ModelInputs(**inputs), BoostingSettings(**manifest["settings"])
        )


DEFAULT_INPUTS = ModelInputs()


def fit_rating_model(
    training: TrainingSet | DataFrame,
    settings: BoostingSettings = TUNED_SETTINGS,
    inputs: ModelInputs = DEFAULT_INPUTS,
) -> RatingModel:
    """Fit gradient-boosted trees to ``stars`` with squared loss on the full training set."""
    if isinstance(training, DataFrame):
        labelled_df = training.select("stars", *inputs.features)
        training = TrainingSet.store(labelled_df, settings.partitions)
    row_count = training.row_count
    if not row_count:
        raise ValueError("there are no training rows to fit a model to")
    log.info(
        "fitting %d features of %d rows with %s",
        len(inputs.features),
        row_count,
        settings,
    )
    parameters = settings.learner_parameters(row_count)
    estimator = GBTRegressor(
        featuresCol=_FEATURES_COLUMN,
        labelCol="stars",
        predictionCol="_prediction",
        **parameters,
    )
    training_df = training.rows
    spark = training.rows.sparkSession
    if row_count > LARGE_FIT_ROWS and _supports_block_boosting(settings, inputs):
        binned = training.binned(inputs, settings)
        with cache_room(
            spark,
            _estimate_block_cache_bytes(
                row_count, len(inputs.features), settings.tree_count
            ),
        ):
            trees = fit_boosted_trees(binned, parameters)
        model = to_mllib_model(spark, estimator, trees, binned.thresholds)
        return RatingModel(model, inputs, settings)
    if settings.stopping_fraction > 0:
        uniform_hash = (
            F.xxhash64(F.lit(settings.seed), *_comparable_values(training_df)) / 2.0**64
            + 0.5
        )
        training_df = training_df.withColumn(
            _VALIDATION_COLUMN, uniform_hash < settings.stopping_fraction
        )
        estimator.setValidationIndicatorCol(_VALIDATION_COLUMN)
        estimator.set(estimator.validationTol, settings.stopping_tolerance)
    with cache_room(
        spark, _estimate_mllib_cache_bytes(row_count, len(inputs.features))
    ):
        return RatingModel(
            estimator.fit(inputs.assemble(training_df)), inputs, settings
        )


def _supports_block_boosting(settings: BoostingSettings, inputs: ModelInputs) -> bool:
    """Check whether ``fit_boosted_trees`` supports this configuration.

    It requires a fixed tree count, limited depth and bin count, and no categorical features.
    """
    return (
        len(inputs.features) > 0
        and not inputs.categories
        and not settings.stopping_fraction
        and settings.tree_count > 0
        and 0 < settings.feature_fraction <= 1
        and 0 < settings.max_depth <= MAX_DEPTH
        and 1 < settings.max_bins <= MAX_BINS
    )


def _estimate_block_cache_bytes(
    row_count: int, feature_count: int, tree_count: int
) -> int:
    """Estimate the ``fit_boosted_trees`` cache size: blocks before and after the latest tree."""
    return 2 * row_count * (12 + feature_count + tree_count // 8)


def _estimate_mllib_cache_bytes(row_count: int, feature_count: int) -> int:
    """Estimate MLlib's cache size: the binned rows, their subsample and the latest residuals."""
    return row_count * (400 + 8 * feature_count)
