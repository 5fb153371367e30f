"""Test that larger training sets increase the number of tasks rather than the task size."""

import time
from dataclasses import dataclass, field
from threading import Barrier

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from ratingflow import workspace
from ratingflow.models import boosted_trees
from ratingflow.models.settings import QUICK_SETTINGS
from ratingflow.plans import ab_testing, collaborative, streams

ROWS_PER_PARTITION = 80


class FitReachedError(Exception):
    pass


@dataclass
class FitTracker:
    partition_rows: list[int] = field(default_factory=list)
    most_at_once: int = 0


@pytest.fixture
def fits_of(spark, small_tables, monkeypatch):
    """Return a runner that stops a job at its first fit calls and reports their partition sizes."""
    tracker, active_estimators = FitTracker(), []

    def fake_fit(estimator, df):
        active_estimators.append(estimator)
        tracker.most_at_once = max(tracker.most_at_once, len(active_estimators))
        partition_sizes = df.groupBy(F.spark_partition_id()).count().collect()
        tracker.partition_rows.extend(size for _, size in partition_sizes)
        time.sleep(0.1)
        active_estimators.remove(estimator)
        raise FitReachedError

    def run_until_fit(job, estimator_cls, **kwargs):
        monkeypatch.setattr(boosted_trees, "ROWS_PER_PARTITION", ROWS_PER_PARTITION)
        monkeypatch.setattr(estimator_cls, "fit", fake_fit)
        with pytest.raises(FitReachedError):
            job(spark, small_tables, **kwargs)
        return tracker

    return run_until_fit


@pytest.mark.parametrize(
    "row_count, partitions", [(10, 4), (400, 4), (401, 5), (2_000, 20)]
)
def test_partition_count_scales_with_row_count(
    spark, monkeypatch, row_count, partitions
):
    monkeypatch.setattr(boosted_trees, "ROWS_PER_PARTITION", 100)
    training_df = boosted_trees.TrainingSet.store(spark.range(row_count), 4).rows
    assert (training_df.count(), training_df.rdd.getNumPartitions()) == (
        row_count,
        partitions,
    )


@pytest.fixture
def short_memory(monkeypatch):
    monkeypatch.setattr(workspace, "cache_capacity", lambda spark: 1_000)


def test_cache_reservations_within_capacity_run_concurrently(spark):
    size = workspace.cache_capacity(spark) // 3
    barrier = Barrier(3, timeout=20)

    def reserve(_):
        with workspace.cache_room(spark, size):
            return barrier.wait()

    assert size > 0 and sorted(
        workspace.run_concurrently(spark, reserve, range(3))
    ) == [0, 1, 2]


def test_ab_test_scoring_has_bounded_partition_size(fits_of):
    tracker = fits_of(ab_testing.ab_test_scoring, GBTRegressor, settings=QUICK_SETTINGS)
    assert max(tracker.partition_rows) < 2 * ROWS_PER_PARTITION


def test_hybrid_model_predictions_has_bounded_partition_size(fits_of):
    tracker = fits_of(
        collaborative.hybrid_model_predictions, GBTRegressor, settings=QUICK_SETTINGS
    )
    assert max(tracker.partition_rows) < 2 * ROWS_PER_PARTITION


def test_stream_pair_scoring_has_bounded_partition_size(fits_of):
    tracker = fits_of(
        streams.stream_pair_scoring, GBTRegressor, settings=QUICK_SETTINGS
    )
    assert max(tracker.partition_rows) < 2 * ROWS_PER_PARTITION
