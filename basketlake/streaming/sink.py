"""A ``foreachBatch`` sink that applies micro-batches to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketlake.errors import CheckpointLostError
from basketlake.storage.files import Folder
from basketlake.storage.scratch import scratch_scope
from basketlake.storage.store import Store


def start_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    has_output: bool,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process the available files and stop, or run indefinitely with trigger interval ``every`` (e.g. "5 minutes").

    Raises ``CheckpointLostError`` if ``has_output`` is true and the checkpoint is missing, because the query would
    reprocess old files under batch ids that are already in use.
    """
    if has_output and not Folder(stream_df.sparkSession, checkpoint_path).last_name(
        "offsets/[0-9]*"
    ):
        raise CheckpointLostError(
            f"restore the checkpoint {checkpoint_path}, or start again with a new output"
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()


def apply_batch_idempotently(
    store: Store,
    batch_df: DataFrame,
    batch_id: int,
    apply_batch: Callable[[Store, DataFrame], object],
) -> None:
    """Commit a batch's changes together with its batch id, so a replayed batch is not applied twice."""
    last_batch_id = store.notes.get("batch_id", -1)
    if batch_id < last_batch_id:
        raise CheckpointLostError(
            f"batch {batch_id} follows batch {last_batch_id}: the checkpoint is another store's"
        )
    if batch_id == last_batch_id:
        # Force evaluation: Spark only saves the streaming state for a batch if the batch is computed.
        batch_df.write.format("noop").mode("append").save()
        return
    with scratch_scope():
        apply_batch(store, batch_df)
        store.commit(batch_id=batch_id)


def start_store_stream(
    stream_df: DataFrame,
    root: str,
    apply_batch: Callable[[Store, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store under ``root``, which also holds the checkpoint."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_batch_idempotently(
            Store(stream_df.sparkSession, root), batch_df, batch_id, apply_batch
        )

    has_output = "batch_id" in Store(stream_df.sparkSession, root).notes
    return start_stream(
        stream_df, f"{root}/_checkpoint", process_batch, has_output, every, output_mode
    )
