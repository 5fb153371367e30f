"""Tests that batch tables commit each batch exactly once, even when a run is interrupted."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ratingflow.filesystem import HadoopPath
from ratingflow.operators.batching import range_batch_id
from ratingflow.sources import batch_tables
from ratingflow.sources.batch_tables import (
    SNAPSHOT_INTERVAL,
    AppendTable,
    ConcurrentWriteError,
    KeyedTable,
)
from tests.support import assert_same_rows

SCHEMA = "id bigint, n bigint"


def make_count_rows(spark, start, stop):
    return spark.range(start, stop, numPartitions=2).withColumn("n", F.lit(1))


def test_append_is_idempotent_for_arbitrary_batch_ids(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    initial_df = table.read()
    batch_ids = ["2024/05/01 é", "_x-1" * 500, "2024/05/01 é"]
    assert [
        table.append(batch_id, make_count_rows(spark, 0, 1)) for batch_id in batch_ids
    ] == [True, True, False]
    assert (
        table.batch_count() == 2
        and table.has_batch(batch_ids[1])
        and not table.has_batch("_x-1")
    )
    assert initial_df.isEmpty()
    assert_same_rows(table.read(), [(0, 1), (0, 1)])


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert("first", make_count_rows(spark, 0, 2))
    failing_expr = F.when(F.col("id") < 2, 9).otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(PySparkException):
        table.upsert(
            "second", make_count_rows(spark, 0, 4).withColumn("n", failing_expr)
        )
    assert_same_rows(table.read(), [(0, 1), (1, 1)])
    table.upsert(
        "second",
        make_count_rows(spark, 1, 3).withColumn("n", F.lit(None).cast("bigint")),
    )
    assert_same_rows(table.read(), [(0, 1), (1, None), (2, None)])


def test_snapshot_keeps_all_keys_and_supersedes_earlier_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    num_batches = SNAPSHOT_INTERVAL + 2
    for i in range(num_batches):
        table.accumulate(
            str(i), make_count_rows(spark, i, i + 2), [F.sum("n").alias("n")]
        )
    assert_same_rows(
        table.read(),
        [(key, 1 if key in (0, num_batches) else 2) for key in range(num_batches + 1)],
    )
    versions = {path.split("/")[-3] for path in table.read().inputFiles()}
    assert versions == {
        f"version={SNAPSHOT_INTERVAL}",
        f"version={SNAPSHOT_INTERVAL + 1}",
    }


def test_writer_removes_only_its_own_superseded_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "SNAPSHOT_INTERVAL", 2)
    KeyedTable(spark, str(tmp_path), SCHEMA, ["id"]).upsert(
        "earlier run", make_count_rows(spark, 0, 1)
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    for i in range(1, 5):
        table.upsert(str(i), make_count_rows(spark, i, i + 1))
    stored_versions = {path.parent.name for path in tmp_path.glob("data/*/attempt=*")}
    assert stored_versions == {f"version={version}" for version in (0, 2, 3, 4)}
    assert table.superseded_versions() == range(2) and table.read().count() == 5


def test_long_history_read_avoids_listing_and_ignores_failed_attempts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "SNAPSHOT_INTERVAL", 2)
    monkeypatch.delattr(HadoopPath, "names")
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for i in range(3):
        table.append(str(i), make_count_rows(spark, i, i + 1))
    make_count_rows(spark, 7, 8).write.parquet(
        f"{tmp_path}/data/version=1/attempt=failed"
    )
    assert_same_rows(table.read(), [(0, 1), (1, 1), (2, 1)])


def test_batch_lookup_cost_is_independent_of_commit_count(spark, tmp_path, monkeypatch):
    checked_paths = []
    original_exists = HadoopPath.exists
    monkeypatch.setattr(
        HadoopPath,
        "exists",
        lambda path: checked_paths.append(path) or original_exists(path),
    )
    (tmp_path / "commits").mkdir()

    def count_exists_calls(num_commits):
        for version in range(num_commits):
            (tmp_path / f"commits/{version:010d}").write_text(
                f"{version},attempt,batch"
            )
        (tmp_path / "latest").write_text(str(num_commits - 1))
        checked_paths.clear()
        table = AppendTable(spark, str(tmp_path), SCHEMA)
        assert table.batch_count() == num_commits and not table.has_batch("new")
        return len(checked_paths)

    assert count_exists_calls(10) == count_exists_calls(10_000)


def test_second_concurrent_commit_fails(spark, tmp_path):
    slow_writer, fast_writer = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["id"]) for _ in range(2)
    )

    def build_batch_after_concurrent_commit():
        fast_writer.upsert("quick", make_count_rows(spark, 0, 1))
        return make_count_rows(spark, 5, 6)

    with pytest.raises(ConcurrentWriteError):
        slow_writer.apply("slow", build_batch_after_concurrent_commit)
    assert not slow_writer.has_batch("slow")
    assert_same_rows(slow_writer.read(), [(0, 1)])
    with pytest.raises(FileExistsError):
        HadoopPath(spark, f"{tmp_path}/commits/0000000000").create_text("late")


def test_range_batches_are_balanced_and_independent_of_partitioning(spark):
    def collect_batch_stats(num_partitions):
        df = spark.range(50_000, numPartitions=num_partitions).selectExpr(
            "id * id - 1000000 AS key"
        )
        grouped = df.groupBy(range_batch_id(df, "key", 5).alias("batch"))
        return (
            grouped.agg(F.count("*"), F.min("key"), F.max("key"))
            .orderBy("batch")
            .collect()
        )

    stats = collect_batch_stats(3)
    assert stats == collect_batch_stats(7) and [row[0] for row in stats] == list(
        range(5)
    )
    assert all(8_500 < row[1] < 11_500 for row in stats)
    assert all(prev[3] < curr[2] for prev, curr in zip(stats, stats[1:]))
