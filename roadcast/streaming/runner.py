"""Run `foreachBatch` streaming queries, checkpointed alongside their output tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadcast.sources.snapshots import Partitioning


@dataclass(frozen=True)
class StreamSettings:
    """Trigger, batch size and table partitioning settings for a streaming job.

    Without `poll_seconds`, a job processes the available files and returns. A batch writes only
    the keys that it changes and reads at most their partitions. History tables are partitioned by
    `period` ('day', 'week' or 'month'), and current-state tables into `buckets` hash buckets.
    """

    files_per_batch: int = 1000
    poll_seconds: int | None = None
    period: str = "week"
    buckets: int = 16

    def by_period(self, column: str) -> Partitioning:
        """Partition a history table by a time column."""
        return Partitioning.by_period(column, self.period)

    def by_bucket(self, column: str) -> Partitioning:
        """Hash-partition a current-state table by its key."""
        return Partitioning.by_bucket(column, self.buckets)


def run_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame], object],
    folder: str,
    settings: StreamSettings,
) -> None:
    """Pass each micro-batch to `handler`, resuming from the checkpoint in `folder`."""
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: handler(batch_df)
    )
    if settings.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.poll_seconds} seconds")
    query = writer.start(checkpointLocation=f"{folder}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()
