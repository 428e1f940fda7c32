"""Run a streaming query as a series of named micro-batches.

Spark replays an interrupted micro-batch from its checkpoint with the same rows and batch id. Stored tables skip batch
names that they have already committed, so together the two provide exactly-once semantics.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from kinrank.session import temporary_scratch


class MicroBatch(NamedTuple):
    """A micro-batch's sequence number, and a name that is unique across streaming queries."""

    number: int
    name: str


def run_stream(
    stream_df: DataFrame,
    output: str,
    handler: Callable[[DataFrame, MicroBatch], object],
    every: str | None = None,
) -> None:
    """Process all available data and return, or run until stopped if given a trigger interval like ``"1 minute"``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_scratch(batch_df.sparkSession):
            handler(batch_df, MicroBatch(batch_id, f"stream-{query_id}-{batch_id}"))

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output}/_checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.start().awaitTermination()
