"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratingflow.workspace import scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint under ``path``.

    On restart, Spark retries the unfinished batch with the same rows and batch ID. The sink
    tables skip batches they have already committed, which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at interval ``every`` (e.g. '1 minute')."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.store(f"batch-{batch_id}", batch_df)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame. Any state is managed by Spark."""
        return stream_df

    @abstractmethod
    def store(self, batch_name: str, batch_df: DataFrame) -> None:
        """Write one transformed micro-batch. Must be idempotent, as batches can be retried."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""
