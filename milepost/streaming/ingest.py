"""Streaming ingestion of CSV files from the landing zone into the silver layer."""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from milepost.plans.ingest import Ingestion
from milepost.runtime.scratch import scratch_scope
from milepost.streaming.batches import with_checkpoint_and_trigger


def start_ingest_stream(
    ingestion: Ingestion,
    checkpoint_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest each new file into the silver layer, producing the same output as the batch job.

    Files must appear atomically, for example by a rename from ``.csv.tmp``. Each batch overwrites
    the output directories of its own files, so replaying it after a restart is idempotent.
    """
    landing = ingestion.landing
    notifications_dir = f"{checkpoint_dir}/notices"

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with scratch_scope(ingestion.spark):
            ingestion.store_files(landing.read_batch(lines), load_no=batch_id + 1)

    def poll_landing_zone() -> None:
        trigger = ingestion.spark._jvm.org.apache.spark.sql.streaming.Trigger
        poll_seconds = max(1, trigger.ProcessingTime(interval).intervalMs() / 1000)
        try:
            while query.isActive:
                landing.post_notices(notifications_dir)
                time.sleep(poll_seconds)
        finally:
            # Without notifications, the stream would keep running and miss files.
            query.stop()

    writer = landing.watch(notifications_dir, files_per_batch).writeStream.foreachBatch(
        process_batch
    )
    query = with_checkpoint_and_trigger(writer, checkpoint_dir, interval).start()
    if interval:
        threading.Thread(target=poll_landing_zone, daemon=True).start()
    return query
