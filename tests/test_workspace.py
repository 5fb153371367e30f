"""Tests that intermediate results are written to the session's checkpoint directory."""

from types import SimpleNamespace

import pytest

from ratingflow.filesystem import HadoopPath
from ratingflow.workspace import (
    run_concurrently,
    keeps_only_result,
    materialize,
    release,
    scratch_scope,
    ensure_shared_folder,
)


def make_mock_session(master, checkpoint_dir=None):
    recorded_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: recorded_dirs[-1] if recorded_dirs else None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_checkpoint_dir():
    assert (
        ensure_shared_folder(make_mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_folder(make_mock_session("yarn"))


def test_local_mode_reuses_checkpoint_dir():
    session = make_mock_session("local[2]")
    assert ensure_shared_folder(session) == ensure_shared_folder(session)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(
        ensure_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    def materialize_range(num_rows):
        return HadoopPath(spark, materialize(spark.range(num_rows)).inputFiles()[0])

    unscoped_file = materialize_range(1)
    with scratch_scope():
        scoped_files = [
            materialize_range(2),
            *run_concurrently(spark, materialize_range, [3, 4]),
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)


def test_step_deletes_intermediates_and_retains_result_until_released(spark):
    files = []

    @keeps_only_result
    def run_step():
        intermediate_df = materialize(spark.range(3))
        files.append(HadoopPath(spark, intermediate_df.inputFiles()[0]))
        return intermediate_df.where("id > 0")

    result_df = run_step()
    files.append(HadoopPath(spark, result_df.inputFiles()[0]))
    release(result_df.select("id"))
    assert result_df.count() == 2 and [file.exists() for file in files] == [False, True]
    release(result_df)
    assert not files[1].exists()


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [5, 1, 3]) == [
        5,
        1,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0, 2])
