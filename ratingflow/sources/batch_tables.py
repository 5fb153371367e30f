"""Parquet tables that apply each named batch exactly once.

Each batch is written to a new folder and becomes visible only when a commit marker references it::

    <path>/data/version=3/attempt=<random>/part-*.parquet
    <path>/commits/0000000003    the version, the attempt and a hash of the batch name
    <path>/batches/<hash>        the version at which the batch was last attempted
    <path>/latest                a recent version count

The last two are only hints, validated against the markers; they keep the cost of a batch
independent of the table's history. A run that stops before committing leaves the table unchanged,
and a committed batch is skipped. If two writers attempt the same version, the second fails.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingflow.filesystem import HadoopPath, TemporaryFolder
from ratingflow.operators.joins import balanced_join

# Number of versions between full snapshots of a keyed table; bounds how many a reader must merge.
# This is part of the storage format: tables written with one value cannot be read with another.
SNAPSHOT_INTERVAL = 16


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table while a batch was being applied."""


class _Commit(NamedTuple):
    version: str
    attempt: str
    batch_hash: str


def _hash(batch_name: str) -> str:
    return hashlib.sha256(batch_name.encode()).hexdigest()


class _BatchTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._schema = schema
        self.columns = StructType.fromDDL(schema).names

    def has_batch(self, batch_name: str) -> bool:
        version = self._hint(f"batches/{_hash(batch_name)}")
        return self._marker(version).exists() and self._commit(
            version
        ).batch_hash == _hash(batch_name)

    def batch_count(self) -> int:
        count = self._hint("latest")
        while self._marker(count).exists():
            count += 1
        return count

    def _file(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def _hint(self, name: str) -> int:
        file = self._file(name)
        return int(file.read_text() or 0) if file.exists() else 0

    def _marker(self, version: int) -> HadoopPath:
        return self._file(f"commits/{version:010d}")

    def _commit(self, version: int) -> _Commit:
        return _Commit(*self._marker(version).read_text().split(","))

    def _write(self, batch_name: str, rows: DataFrame, version: int) -> TemporaryFolder:
        folder = TemporaryFolder(self._file(f"data/version={version}"), "attempt=")
        rows.to(StructType.fromDDL(self._schema)).write.mode("append").parquet(
            str(folder)
        )
        folder.keep()
        commit = _Commit(
            str(version), str(folder).rpartition("=")[2], _hash(batch_name)
        )
        try:
            if self._marker(version).exists():
                raise FileExistsError
            self._file(f"batches/{commit.batch_hash}").write_text(commit.version)
            self._marker(version).create_text(",".join(commit))
        except FileExistsError:
            folder.close()
            raise ConcurrentWriteError(
                f"{self.path} already has a version {version}"
            ) from None
        self._file("latest").write_text(str(version + 1))
        return folder

    def _read(self, versions: range) -> DataFrame:
        """Read the committed rows of the given versions, including a ``version`` column."""
        schema = f"{self._schema}, version bigint"
        if not versions:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], schema).limit(0)
        data_path = f"{self.path}/data"
        reader = self.spark.read.schema(f"{schema}, attempt string").option(
            "basePath", data_path
        )
        if len(versions) <= SNAPSHOT_INTERVAL:
            commits = map(self._commit, versions)
            folders = (
                f"{data_path}/version={commit.version}/attempt={commit.attempt}"
                for commit in commits
            )
            return reader.parquet(*folders).drop("attempt")
        # For a long history, read the commit markers on the executors instead of the driver.
        markers = self.spark.read.schema(
            "version bigint, attempt string, batch_hash string"
        )
        markers = markers.csv(f"{self.path}/commits")
        markers = markers.where(F.col("version").between(versions[0], versions[-1]))
        return balanced_join(
            reader.parquet(data_path), markers, "attempt", "semi"
        ).drop("attempt")


class AppendTable(_BatchTable):
    """An append-only table."""

    def append(self, batch_name: str, rows: DataFrame) -> bool:
        """Append a batch's rows. Return False without writing if it was already applied."""
        version = self.batch_count()
        if self.has_batch(batch_name):
            return False
        self._write(batch_name, rows, version)
        return True

    def read(self) -> DataFrame:
        """Read the current rows. Later batches don't affect the returned DataFrame."""
        return self._read(range(self.batch_count())).drop("version")


class KeyedTable(_BatchTable):
    """A merge-on-read table with one row per key. A batch writes only the rows it changes.

    A version is superseded once two later snapshots exist, which gives readers one snapshot
    interval to finish. Each writer deletes only the superseded versions that it wrote.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._written: dict[int, TemporaryFolder] = {}

    def upsert(self, batch_name: str, updates: DataFrame) -> bool:
        """Insert or replace rows, one per key. Return False if the batch was already applied."""
        return self.apply(batch_name, lambda: updates)

    def accumulate(
        self, batch_name: str, rows: DataFrame, aggregates: Sequence[Column]
    ) -> bool:
        """Aggregate a batch's rows (any number per key) into the stored rows for the same keys."""

        def compute_totals() -> DataFrame:
            return (
                rows.unionByName(self.read(matching=rows))
                .groupBy(*self.key)
                .agg(*aggregates)
            )

        return self.apply(batch_name, compute_totals)

    def apply(self, batch_name: str, compute_updates: Callable[[], DataFrame]) -> bool:
        """Upsert rows derived from the current table state, failing on a concurrent write."""
        version = self.batch_count()
        if self.has_batch(batch_name):
            return False
        updates = compute_updates()
        if version and version % SNAPSHOT_INTERVAL == 0:
            versioned_updates = updates.select(
                *self.columns, F.lit(version).alias("version")
            )
            updates = self._newest_per_key(
                versioned_updates.unionByName(self._live_rows())
            )
        self._written[version] = self._write(batch_name, updates, version)
        for expired_version in [
            v for v in self._written if v < _oldest_retained_version(version + 1)
        ]:
            self._written.pop(expired_version).close()
        return True

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the latest row for each key, optionally limited to the keys in ``matching``."""
        rows = self._live_rows()
        if matching is not None:
            rows = rows.join(
                matching.select(*self.key).distinct(), self.key, "left_semi"
            )
        return self._newest_per_key(rows)

    def superseded_versions(self) -> range:
        """Return the versions, from any writer, whose folders under ``data`` can be expired."""
        return range(_oldest_retained_version(self.batch_count()))

    def _live_rows(self) -> DataFrame:
        count = self.batch_count()
        return self._read(range(_last_snapshot_version(count), count))

    def _newest_per_key(self, rows: DataFrame) -> DataFrame:
        value_cols = (name for name in self.columns if name not in self.key)
        latest_values = (F.max_by(name, "version").alias(name) for name in value_cols)
        return rows.groupBy(*self.key).agg(*latest_values).select(*self.columns)


def _last_snapshot_version(version_count: int) -> int:
    return max(version_count - 1, 0) // SNAPSHOT_INTERVAL * SNAPSHOT_INTERVAL


def _oldest_retained_version(version_count: int) -> int:
    return _last_snapshot_version(version_count) - SNAPSHOT_INTERVAL
