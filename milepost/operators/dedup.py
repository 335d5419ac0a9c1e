"""Skew-tolerant deduplication and lag by key.

Deduplication uses aggregations rather than window functions: with map-side partial aggregation,
even a hot key holding a third of the table shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.sqltext import identifier
from milepost.operators.ordering import BUCKET_BITS
from milepost.runtime.scratch import stage


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest ``order_col`` per key. ``order_col`` must be unique per key.

    Null keys form one group. ``extra_aggs`` are additional aggregates over all of a key's rows.
    """
    return _select_row_per_key("min", df, keys, order_col, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Like ``first_per_key``, but return the row with the highest ``order_col``."""
    return _select_row_per_key("max", df, keys, order_col, extra_aggs)


def _select_row_per_key(
    agg_name: str,
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    order_sql = identifier(order_col)
    value_columns = [identifier(name) for name in df.columns if name not in keys]
    aggs = [
        F.expr(
            f"{agg_name}({order_sql}) AS {order_sql}"
            if col == order_sql
            else f"{agg_name}_by({col}, {order_sql}) AS {col}"
        )
        for col in value_columns
    ]
    return df.groupBy(*map(identifier, keys)).agg(*aggs, *extra_aggs)


def with_previous_value(
    df: DataFrame, key: str, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``value_col`` from the key's previous row, ordered by ``order_col``, a unique integer.

    Equivalent to ``lag``, without sending all of a key's rows to one task. Rows are sorted globally
    and split into bounded buckets, and the lag is computed within each bucket. Only a key's first
    rows in each bucket are then shuffled together, to get the last value of the preceding bucket.
    """
    bucket_id = F.shiftright(F.monotonically_increasing_id(), BUCKET_BITS)
    bucket_window = Window.partitionBy(key, "_stretch").orderBy(order_col)
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucketed = stage(
        df.orderBy(order_col).withColumn("_stretch", bucket_id)
    ).withColumns(
        {
            "_previous": F.lag(value_col).over(bucket_window),
            "_closing": F.last(value_col).over(unbounded_window),
            "_inner": F.when(F.row_number().over(bucket_window) > 1, F.col("_stretch")),
        }
    )
    previous_bucket_value = F.lag("_closing").over(
        Window.partitionBy(key, "_inner").orderBy(order_col)
    )
    previous_value = F.when(F.col("_inner").isNull(), previous_bucket_value).otherwise(
        F.col("_previous")
    )
    return bucketed.select(
        *map(identifier, df.columns), previous_value.alias(output_col)
    )
