"""Exactly-once micro-batch writes to a table store."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from milepost.runtime.scratch import scratch_scope
from milepost.sinks.store import TableStore, Transaction


def with_checkpoint_and_trigger(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger)


def stream_into_store(
    stream_df: DataFrame,
    store: TableStore,
    stream_name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that calls ``apply_batch`` in a transaction for each micro-batch.

    Spark replays a batch if the query stops before checkpointing its completion. The batch ID is
    committed with the tables, so a replayed batch is detected and skipped. The checkpoint is kept
    inside the store because batch IDs are only meaningful relative to that checkpoint.
    """
    last_batch_key = f"stream:{stream_name}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark), store.transaction() as txn:
            if batch_id > txn.marks.get(last_batch_key, -1):
                apply_batch(txn, batch)
                txn.marks[last_batch_key] = batch_id
                txn.commit()

    checkpoint_dir = f"{store.root}/_streams/{stream_name}"
    return with_checkpoint_and_trigger(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint_dir, interval
    ).start()


def add_to_totals(
    txn: Transaction, table: str, keys: Sequence[str], batch_totals: DataFrame
) -> DataFrame:
    """Return ``batch_totals`` summed per key with the matching columns of the stored table."""
    if not txn.has(table):
        return batch_totals
    combined = txn.read(table).select(*batch_totals.columns).unionByName(batch_totals)
    return combined.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in batch_totals.columns if c not in keys)
    )
