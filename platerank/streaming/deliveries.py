"""Write streams to stored tables with exactly-once semantics per micro-batch.

On restart, Spark replays the micro-batch that was in progress. Each sink commits its output under
the batch's label, so a replay of an already committed batch is detected and skipped. A checkpoint
and its table must therefore stay together, and are stored in the same folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr

from platerank.sources.scratch import materialize
from platerank.sources.store import VersionStore

# Commits a micro-batch to the sink under the given label.
BatchHandler = Callable[[DataFrame, str], object]


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first micro-batch. For ``process_available_updates``.

    Streaming ``dropDuplicates`` would shuffle every copy of a row to one task, whereas an
    aggregation combines them map-side first. A batch has one timestamp, which is stable on replay.
    """
    return (
        stream.withColumn("delivered_at", current_timestamp())
        .groupBy(*stream.columns)
        .agg(expr("min(delivered_at) = max(delivered_at) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def process_available_batches(
    stream: DataFrame, sink: VersionStore, handler: BatchHandler
) -> None:
    """Apply each micro-batch of a stateless stream until all available input is processed."""
    run_available_now(
        stream,
        sink,
        lambda batch_df, batch_id: _apply_batch_once(sink, handler, batch_df, batch_id),
    )


def process_available_updates(
    stream: DataFrame, sink: VersionStore, handler: BatchHandler
) -> None:
    """Like ``process_available_batches``, but for a streaming aggregation in update mode."""

    def materialize_and_apply(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch advances the state store, so it must happen once, even on a replay.
        # The rows are read back in the sink's session, where adaptive execution is still enabled.
        _apply_batch_once(sink, handler, materialize(batch_df, sink.spark), batch_id)

    run_available_now(stream, sink, materialize_and_apply, "update")


def run_available_now(
    stream: DataFrame,
    sink: VersionStore,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Pass each available batch and its ID to ``handler``, which must be idempotent, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{sink.path}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _apply_batch_once(
    sink: VersionStore, handler: BatchHandler, batch_df: DataFrame, batch_id: int
) -> None:
    label = f"delivery{batch_id:010d}"
    committed_label = sink.label()
    if label < committed_label:
        raise RuntimeError(
            f"{sink.path} is ahead of its checkpoint; was that lost or replaced?"
        )
    if label > committed_label:
        handler(batch_df, label)
