"""Backfill a streaming job by replaying historical data one batch at a time.

A delivery's batches are staged once, in parallel, under the job's path, then moved into its
landing directory one at a time. The job resumes from its checkpoint for each batch, as it would
on a scheduled run. Rerunning a delivery processes only the remaining batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.filesystem import HadoopPath, TemporaryFolder
from ratingflow.operators.batching import range_batch_id
from ratingflow.operators.joins import balanced_join
from ratingflow.sources.archive import restore_files
from ratingflow.sources.lines import stream_lines
from ratingflow.streaming.job import StreamJob
from ratingflow.workspace import materialize

_BATCH_COLUMN = "batch"


def replay_table(
    job: StreamJob, df: DataFrame, batch_id: Column, delivery_name: str = "history"
) -> DataFrame:
    """Replay ``df`` through ``job`` in ``batch_id`` order and return the job's output."""
    writer = df.withColumn(_BATCH_COLUMN, batch_id).write.partitionBy(_BATCH_COLUMN)
    staging = _stage_batches(job, delivery_name, writer.parquet)
    reader = job.spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    return _deliver_batches(job, reader.parquet, staging, delivery_name)


def replay_files(
    job: StreamJob,
    lines_df: DataFrame,
    num_batches: int,
    delivery_name: str = "history",
) -> DataFrame:
    """Restore and replay whole archived files, oldest first, and return the job's output."""

    def write_batches(path: str) -> None:
        files_df = materialize(
            lines_df.groupBy("file_name").agg(F.min("position").alias("start"))
        )
        schedule_df = files_df.select(
            "file_name",
            range_batch_id(files_df, "start", num_batches).alias(_BATCH_COLUMN),
        )
        restore_files(
            balanced_join(lines_df, schedule_df, "file_name"), path, [_BATCH_COLUMN]
        )

    staging = _stage_batches(job, delivery_name, write_batches)
    return _deliver_batches(
        job, lambda path: stream_lines(job.spark, path), staging, delivery_name
    )


def _stage_batches(
    job: StreamJob, delivery_name: str, write: Callable[[str], None]
) -> HadoopPath:
    """Stage batches once and return their directory. A marker file naming it commits the write."""
    staging = HadoopPath(job.spark, f"{job.path}/staging")
    commit_marker = staging / delivery_name
    if not commit_marker.exists():
        temp_dir = TemporaryFolder(staging, "batches-")
        write(f"{temp_dir}/rows")
        temp_dir.keep()
        commit_marker.create_text(str(temp_dir).rpartition("/")[2])
    return staging / commit_marker.read_text() / "rows"


def _deliver_batches(
    job: StreamJob,
    open_stream: Callable[[str], DataFrame],
    staging: HadoopPath,
    delivery_name: str,
) -> DataFrame:
    landing = HadoopPath(job.spark, f"{job.path}/landing")
    is_resumed = landing.exists()
    landing.make_folder()
    stream_df = open_stream(str(landing))
    if is_resumed:
        # Process any batch left by an interrupted run first, so it isn't merged with the next one.
        job.start(stream_df).awaitTermination()
    prefix = f"{_BATCH_COLUMN}="
    batch_ids = [
        name.removeprefix(prefix) for name in staging.names() if name.startswith(prefix)
    ]
    for batch_id in sorted(batch_ids, key=int):
        (staging / f"{prefix}{batch_id}").move_to(
            landing / f"{delivery_name}-{batch_id}"
        )
        job.start(stream_df).awaitTermination()
    return job.read()
