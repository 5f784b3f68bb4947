"""Helpers for running streaming queries that merge micro-batches into tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matchform.errors import raising_schema_errors
from matchform.sources.scratch import scratch_scope
from matchform.sources.tables import Table


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a file stream.

    Without an `interval`, such as `"1 minute"`, the query processes all available files and stops.
    """

    interval: str | None = None
    files_per_batch: int | None = None


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: Table

    def wait(self, timeout: int | None = None) -> Table:
        """Block until the query terminates or `timeout` seconds pass. Raise if the query failed."""
        with raising_schema_errors():
            self.query.awaitTermination(timeout)
        return self.table


def start(
    stream_df: DataFrame,
    merge_fn: Callable[[DataFrame], object],
    checkpoint_path: str,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `merge_fn` on every micro-batch.

    On restart, Spark replays the unfinished batch from `checkpoint_path`. Every merge function in
    this package is idempotent, so replay gives exactly-once semantics.
    """
    spark = stream_df.sparkSession

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(spark):
            merge_fn(batch_df)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(merge_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
