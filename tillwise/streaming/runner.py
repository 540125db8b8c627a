"""Shared ``foreachBatch`` runner for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.sources.scratch import materialize, short_lived_scratch

BatchHandler = Callable[[DataFrame, int], None]


def run_batches(
    stream: DataFrame,
    handler: BatchHandler,
    location: str,
    every: str | None = None,
    land: Callable[[DataFrame, SparkSession], DataFrame] = materialize,
) -> StreamingQuery:
    """Start a query that passes each micro-batch, materialized by ``land``, to ``handler``.

    The handler also receives a batch ID, which starts at 1 because 0 is reserved for seed rows. An
    interrupted batch is retried with the same ID, so a handler gets exactly-once semantics by
    reading table state from before that ID and writing under it. ``every`` is the trigger interval,
    such as ``"1 minute"``. If it is omitted, the query processes all available data and stops.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, spark_batch_id: int) -> None:
        with short_lived_scratch(spark):
            handler(land(batch_df, spark), spark_batch_id + 1)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{location}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
