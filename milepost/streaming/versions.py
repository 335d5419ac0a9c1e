"""Streams of accident versions: emit each distinct version once, or keep only the latest."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from milepost.domains import ACCIDENT_COUNTS, cast_columns
from milepost.plans.merges import CURRENT_ACCIDENTS, upsert_accidents
from milepost.runtime.scratch import stage
from milepost.sinks.store import TableStore, Transaction
from milepost.streaming.batches import with_checkpoint_and_trigger, stream_into_store

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def distinct_accident_versions(accidents: DataFrame) -> DataFrame:
    """Return the distinct combinations of accident number, locality, date and counts.

    Supports both batch and streaming DataFrames.
    """
    typed_cols = cast_columns("data_acidente", *ACCIDENT_COUNTS)
    versions = accidents.select("num_acidente", "chv_localidade", *typed_cols)
    return (
        _deduplicate_arrow_batches(versions) if versions.isStreaming else versions
    ).dropDuplicates()


def stream_accident_versions(
    accidents: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each new accident version to a Parquet table, dropping redelivered duplicates.

    Every version stays in the streaming state, which is partitioned by all eight columns, so a hot
    accident number or locality doesn't cause skew. State is kept on disk in RocksDB, unless the
    session already configures a state store provider.
    """
    conf = accidents.sparkSession.conf
    writer = with_checkpoint_and_trigger(
        distinct_accident_versions(accidents).writeStream, checkpoint_dir, interval
    )
    if conf.get(_STATE_STORE_PROVIDER_KEY, None):
        return writer.start(output_dir, "parquet")
    conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.start(output_dir, "parquet")
    finally:
        conf.unset(_STATE_STORE_PROVIDER_KEY)


def stream_current_accidents(
    accidents: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the store, keeping only the latest version of each accident."""

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        upsert_accidents(txn, stage(batch))

    return stream_into_store(accidents, store, CURRENT_ACCIDENTS, apply_batch, interval)


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so all duplicates
    of a frequently repeated row would otherwise go to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
