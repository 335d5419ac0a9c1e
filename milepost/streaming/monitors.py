"""Running totals over a stream. Each micro-batch is aggregated, then added to the stored totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.domains import cast_columns
from milepost.functions.dates import week_start
from milepost.functions.numbers import total
from milepost.functions.text import null_if_missing
from milepost.history.current import get_current_localities
from milepost.runtime.scratch import stage
from milepost.sinks.store import TableStore, Transaction
from milepost.streaming.batches import add_to_totals, stream_into_store

WEEKLY_TOTALS = "weekly_totals"
MISSING_VALUES = "missing_values"


def stream_weekly_totals(
    accidents: DataFrame,
    localities: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain row, accident and death counts per week and state.

    The locality lookup is materialized at startup and is not refreshed.
    """
    locality_lookup = stage(get_current_localities(localities, "uf"))

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        week = week_start("data_acidente").alias("week_start")
        locality_totals = batch.groupBy("chv_localidade", week).agg(
            F.count("*").alias("row_count"),
            total("qtde_acidente").alias("accidents"),
            total("qtde_obitos").alias("deaths"),
        )
        keys = ["week_start", "uf"]
        batch_totals = (
            locality_totals.join(locality_lookup, "chv_localidade", "left")
            .groupBy(*keys)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("row_count", "accidents", "deaths")
                )
            )
        )
        txn.replace(
            WEEKLY_TOTALS, add_to_totals(txn, WEEKLY_TOTALS, keys, batch_totals)
        )

    stream_df = accidents.select(
        "chv_localidade", *cast_columns("data_acidente", "qtde_acidente", "qtde_obitos")
    )
    return stream_into_store(stream_df, store, WEEKLY_TOTALS, apply_batch, interval)


def stream_missing_values(
    stream_df: DataFrame,
    columns: Sequence[str],
    store: TableStore,
    max_missing_ratio: float = 0.25,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain missing value counts per source file and column.

    ``alert`` is set when the missing ratio exceeds ``max_missing_ratio``. It is recomputed from
    the running totals, so it clears if later rows of the file bring the ratio back down.
    """
    keys = ["source_relative_path", "column_name"]

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        missing_counts = (
            F.count_if(null_if_missing(name).isNull()).alias(name) for name in columns
        )
        batch_totals = (
            batch.groupBy("source_relative_path")
            .agg(F.count("*").alias("row_count"), *missing_counts)
            .unpivot(
                ["source_relative_path", "row_count"], None, "column_name", "null_count"
            )
            .select(*keys, "row_count", "null_count")
        )
        alert = F.col("null_count") > F.col("row_count") * max_missing_ratio
        totals = add_to_totals(txn, MISSING_VALUES, keys, batch_totals)
        txn.replace(MISSING_VALUES, totals.withColumn("alert", alert))

    return stream_into_store(stream_df, store, MISSING_VALUES, apply_batch, interval)
