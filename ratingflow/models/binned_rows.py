"""Pack training rows into compact blocks of bin indices for vectorised aggregation.

Each row uses one byte per feature and one bit per tree, plus its label. Bin thresholds and row
subsampling follow ``GBTRegressor``, so training on the blocks produces the same trees.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.models.settings import BoostingSettings
from ratingflow.workspace import materialize

ROWS_PER_BLOCK = 60_000
MIN_ROWS_PER_TASK = 500_000

_THRESHOLD_SAMPLE_ROWS = 10_000
_DRAWS_PER_WORD = 32

# Pickle this module by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class BinningSettings:
    """Settings for feature binning and for row subsampling in the first ``tree_count`` trees."""

    seed: int
    max_bins: int
    row_fraction: float
    tree_count: int

    @classmethod
    def of(cls, settings: BoostingSettings) -> BinningSettings:
        """Derive settings, rounding the tree count up so different-length fits can share samples."""
        tree_count = math.ceil(settings.tree_count / _DRAWS_PER_WORD) * _DRAWS_PER_WORD
        return cls(settings.seed, settings.max_bins, settings.row_fraction, tree_count)

    def draws(self, first_tree: int) -> Column:
        """Return a bitmask of the trees that sample the row, starting at ``first_tree``."""
        bitmask = F.lit(0)
        for bit in range(_DRAWS_PER_WORD):
            is_sampled = F.rand(self.seed + first_tree + bit + 1) < self.row_fraction
            bitmask = bitmask.bitwiseOR(F.shiftleft(is_sampled.cast("int"), bit))
        return bitmask


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data, stored in ``table`` with one row per block.

    Each block has ``stars`` (labels), ``draws`` (a sample mask per tree) and ``bins`` (bin indices
    per feature). A value's bin index is the number of its feature's ``thresholds`` below it.
    """

    table: DataFrame
    thresholds: Sequence[np.ndarray]

    @classmethod
    def store(
        cls,
        df: DataFrame,
        row_count: int,
        features: Sequence[Column],
        binning: BinningSettings,
    ) -> BinnedRows:
        """Pack all rows into materialized blocks. ``df`` must have a deterministic row order."""
        feature_cols = [
            feature.alias(f"value_{index}") for index, feature in enumerate(features)
        ]
        thresholds = _learn_thresholds(df.select(*feature_cols), row_count, binning)
        sample_mask_cols = [
            binning.draws(first_tree).alias(f"draws_{first_tree}")
            for first_tree in range(0, binning.tree_count, _DRAWS_PER_WORD)
        ]
        blocks_df = df.select(
            F.col("stars").cast("double"), *feature_cols, *sample_mask_cols
        ).mapInArrow(
            partial(_pack_blocks, thresholds),
            "stars binary, draws array<binary>, bins array<binary>",
        )
        # Limit the partition count: launching a task costs as much as aggregating several blocks.
        partition_count = math.ceil(row_count / MIN_ROWS_PER_TASK)
        return cls(materialize(blocks_df).coalesce(partition_count), thresholds)

    def select(self, feature_indices: Sequence[int]) -> BinnedRows:
        """Return the same rows with only the features at the given indices, in that order."""
        bins = F.array(*(F.col("bins")[index] for index in feature_indices))
        thresholds = [self.thresholds[index] for index in feature_indices]
        return BinnedRows(self.table.withColumn("bins", bins), thresholds)


def _learn_thresholds(
    features_df: DataFrame, row_count: int, binning: BinningSettings
) -> list[np.ndarray]:
    """Compute each column's bin thresholds from a sample whose size doesn't grow with the input."""
    spark = features_df.sparkSession
    fraction = min(max(binning.max_bins**2, _THRESHOLD_SAMPLE_ROWS) / row_count, 1.0)
    # Sample the JVM RDD to match MLlib; the DataFrame and Python RDD samplers pick different rows.
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        binning.seed
    ).nextInt()
    sample_jrdd = features_df._jdf.javaRDD().sample(False, fraction, seed)
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_jrdd, features_df._jdf.schema()),
        spark,
    )
    columns = np.array(sample_df.collect(), dtype=float).T
    return [
        _compute_bin_thresholds(column, fraction * row_count, binning.max_bins)
        for column in columns
    ]


def _compute_bin_thresholds(
    sample: np.ndarray, expected_rows: float, max_bins: int
) -> np.ndarray:
    """Return midpoints that split the sample into approximately equi-depth bins.

    If the sample has fewer than ``expected_rows`` rows, the missing rows are treated as zeros.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_rows - counts.sum()) > 1e-6:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    target_count = stride = expected_rows / max_bins
    thresholds = []
    cumulative_counts = counts.cumsum()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
            target_count += stride
    return np.array(thresholds)


def _pack_blocks(
    thresholds: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= ROWS_PER_BLOCK:
            yield _encode_block(thresholds, pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _encode_block(thresholds, pa.Table.from_batches(buffer))


def _encode_block(thresholds: Sequence[np.ndarray], table: pa.Table) -> pa.RecordBatch:
    stars, *columns = (column.to_numpy() for column in table.columns)
    if not np.isfinite(stars).all():
        raise ValueError("the stars of a training row must be a finite number")
    bins = [
        np.searchsorted(feature_thresholds, values).astype(np.uint8).tobytes()
        for feature_thresholds, values in zip(thresholds, columns)
    ]
    sample_masks = [
        np.packbits((bitmask >> bit) & 1 == 1).tobytes()
        for bitmask in columns[len(thresholds) :]
        for bit in range(_DRAWS_PER_WORD)
    ]
    return pa.record_batch(
        {"stars": [stars.tobytes()], "draws": [sample_masks], "bins": [bins]}
    )
