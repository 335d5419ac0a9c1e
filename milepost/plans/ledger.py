"""Track which source files have been loaded into a store.

Incremental loads track files rather than deliveries, because agencies send a delivery's files at
different times. The ledger is a table in the store, so it is committed atomically with the data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.domains import Sources
from milepost.operators.frames import stack
from milepost.operators.joins import skew_safe_join
from milepost.runtime.scratch import stage, stage_with_metrics
from milepost.sinks.store import Snapshot
from milepost.sources.csv_files import MAX_BROADCAST_FILES

logger = logging.getLogger(__name__)

_FILE_KEY_COLUMNS = ["source_relative_path", "reference_date"]


def build_ledger_entries(sources: Sources) -> DataFrame:
    """Build one ledger entry per source file, with its domain, delivery and row count."""
    return stack(
        df.groupBy(F.lit(domain).alias("domain"), *_FILE_KEY_COLUMNS).agg(
            F.count("*").alias("row_count")
        )
        for domain, df in sources.items()
    )


def find_new_files(
    snapshot: Snapshot, ledger_table: str, sources: Sources
) -> DataFrame:
    """Return entries for files not yet in ``ledger_table``. Append them when loading their rows.

    A loaded file whose row count has changed can't be fixed by appending, so a warning is logged.
    """
    if not snapshot.has(ledger_table):
        return stage(build_ledger_entries(sources))
    ledger_df = snapshot.read(ledger_table).withColumnRenamed("row_count", "held_rows")
    has_changed = F.col("held_rows") != F.col("row_count")
    files_df, metrics = stage_with_metrics(
        build_ledger_entries(sources).join(
            ledger_df, ["domain", *_FILE_KEY_COLUMNS], "left"
        ),
        changed=F.count_if(has_changed),
        example=F.min(F.when(has_changed, F.col("source_relative_path"))),
    )
    if metrics["changed"]:
        logger.warning(
            "%(changed)d files, such as %(example)s, have changed since they were loaded; "
            "only a refresh takes their new rows",
            metrics,
        )
    return files_df.filter("held_rows IS NULL").drop("held_rows")


def filter_by_files(sources: Sources, files_df: DataFrame) -> Sources:
    """Filter ``sources`` to files from ``find_new_files``. Scans prune all earlier deliveries."""
    file_count, min_date = files_df.agg(F.count("*"), F.min("reference_date")).first()

    def filter_domain(domain: str) -> DataFrame:
        recent_df = sources[domain].filter(F.col("reference_date") >= min_date)
        domain_files_df = files_df.filter(F.col("domain") == domain).select(
            _FILE_KEY_COLUMNS
        )
        return skew_safe_join(
            recent_df,
            domain_files_df,
            _FILE_KEY_COLUMNS,
            "left_semi",
            known_small=file_count <= MAX_BROADCAST_FILES,
        )

    return {domain: filter_domain(domain) for domain in sources}
