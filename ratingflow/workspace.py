"""Scratch storage for intermediate results that survives executor loss.

All data is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from statistics import median_low
from threading import Condition
from typing import ParamSpec, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ratingflow.filesystem import HadoopPath, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")
Arguments = ParamSpec("Arguments")

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_cache_reservations: list[int] = []
_cache_freed = Condition()


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the shared scratch directory, setting Spark's checkpoint directory if it is unset.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted when the application exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="ratingflow-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        shared_dir = temp_dir.name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory.

    It is deleted when the enclosing ``scratch_scope`` exits or, without one, at application exit.
    """
    return f"{_scratch_folder(spark, _scope.get())}/{label}"


def _scratch_folder(spark: SparkSession, scope: ExitStack | None) -> TemporaryFolder:
    temp_dir = TemporaryFolder(
        HadoopPath(spark, ensure_shared_folder(spark)), "ratingflow-"
    )
    if scope is not None:
        scope.callback(temp_dir.close)
    return temp_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch paths created in the block on exit. Intended for long-running applications.

    DataFrames built inside the block must not be used after it exits.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and return a DataFrame that reads it back.

    This truncates the lineage like a checkpoint, but also allows column pruning and gives the
    planner accurate size statistics, so Spark broadcasts the table only if it is small.
    """
    return _store(rows, _scope.get())


def _store(rows: DataFrame, scope: ExitStack | None) -> DataFrame:
    spark = rows.sparkSession
    temp_dir = _scratch_folder(spark, scope)
    rows.write.parquet(f"{temp_dir}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")
    _folders[materialized_df] = temp_dir
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by ``materialize``. They must not be read again.

    Other DataFrames are ignored.
    """
    for table in tables:
        if (temp_dir := _folders.pop(table, None)) is not None:
            temp_dir.close()


def keeps_only_result(
    step: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate ``step`` to materialize its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_scope = _scope.get()
        with scratch_scope():
            return _store(step(*args, **kwargs), outer_scope)

    return wrapper


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def cache_capacity(spark: SparkSession) -> int:
    """Estimate the total on-heap storage memory across executors, in bytes."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [executor.totalOnHeapStorageMemory() for executor in executors]
    # The list includes the driver, which caches data only when it is the sole executor.
    return median_low(storage_bytes or [0]) * max(len(storage_bytes) - 1, 1)


@contextmanager
def cache_room(spark: SparkSession, size: int) -> Iterator[None]:
    """Reserve ``size`` bytes of cache memory, blocking until they fit with other reservations.

    This stops concurrent iterative jobs from evicting each other's cached data to disk.
    A reservation that exceeds the total capacity runs exclusively.
    """

    def has_capacity() -> bool:
        return not _cache_reservations or sum(
            _cache_reservations
        ) + size <= cache_capacity(spark)

    with _cache_freed:
        _cache_freed.wait_for(has_capacity)
        _cache_reservations.append(size)
    try:
        yield
    finally:
        with _cache_freed:
            _cache_reservations.remove(size)
            _cache_freed.notify_all()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers=limit) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
