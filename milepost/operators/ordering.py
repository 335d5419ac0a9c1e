"""Sorting, gap-free numbering and top-k selection."""

from __future__ import annotations

import itertools
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.sqltext import column
from milepost.operators.frames import create_local_dataframe
from milepost.runtime.scratch import stage, stage_with_metrics

# Low bits that monotonically_increasing_id uses for the row number; the rest hold the partition ID.
ROW_BITS = 33

# Each bucket spans 2 ** 18 positions. The number of buckets collected to the driver is capped.
BUCKET_BITS = 18
_MAX_COLLECTED_BUCKETS = 50_000


def nulls_last(
    columns: Sequence[str], descending: Collection[str] = ()
) -> list[Column]:
    """Build a sort order with nulls last in either direction. Strings sort by code point."""
    return [
        (
            column(name).desc_nulls_last()
            if name in descending
            else column(name).asc_nulls_last()
        )
        for name in columns
    ]


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    start: int = 1,
    compression: str | None = None,
) -> DataFrame:
    """Prepend a gap-free ``bigint`` row number that counts from ``start`` in the given order.

    An unpartitioned window would move every row to one task. Instead, rows are range-partitioned,
    numbered within each partition, and offset by the sizes of the preceding partitions. Spark
    resamples range bounds each time a sort runs, so the sorted rows are staged before they are
    counted, with ``compression`` if given. Only one count per partition is collected.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    staged_df, metrics = stage_with_metrics(
        sorted_df, compression=compression, last=F.max("_place")
    )
    partition_id_sql = f"int(shiftright(_place, {ROW_BITS}))"
    max_partition_id = (metrics["last"] or 0) >> ROW_BITS
    sizes = (
        dict(staged_df.groupBy(F.expr(partition_id_sql)).count().collect())
        if max_partition_id
        else {}
    )
    offsets = itertools.accumulate(
        (sizes.get(i, 0) for i in range(max_partition_id)), initial=start
    )
    offset_sql = f"get(array({', '.join(f'{offset}L' for offset in offsets)}), {partition_id_sql})"
    row_number = F.expr(f"{offset_sql} + _place % {1 << ROW_BITS}L")
    return staged_df.select(row_number.alias(output_col), "*").drop("_place")


def number_by_position(
    df: DataFrame,
    position_col: str,
    tiebreakers: Sequence[str],
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Number rows like ``number_rows``, ordering first by a nearly unique integer ``position_col``.

    The position's high bits already split the rows into deterministic buckets of bounded size,
    so nothing is sampled or staged. ``df`` is scanned twice, the first time for that column only.
    """
    bucketed_df = df.withColumn("_stretch", F.shiftright(position_col, BUCKET_BITS))
    offsets_df = _compute_bucket_offsets(
        bucketed_df.groupBy("_stretch").agg(F.count("*").alias("_size")), start
    )
    bucket_window = Window.partitionBy("_stretch").orderBy(
        *nulls_last([position_col, *tiebreakers])
    )
    row_number = F.col("_start") + F.row_number().over(bucket_window) - 1
    return bucketed_df.join(offsets_df, "_stretch").select(
        row_number.alias(output_col), *map(column, df.columns)
    )


def _compute_bucket_offsets(sizes_df: DataFrame, start: int) -> DataFrame:
    """Compute prefix sums of bucket sizes, recursing on coarser buckets if too many to collect."""
    sizes = sorted(sizes_df.limit(_MAX_COLLECTED_BUCKETS + 1).collect())
    if len(sizes) <= _MAX_COLLECTED_BUCKETS:
        offsets = itertools.accumulate((size for _, size in sizes), initial=start)
        bucket_offsets = zip((bucket for bucket, _ in sizes), offsets)
        return create_local_dataframe(
            sizes_df.sparkSession, bucket_offsets, "_stretch bigint, _start bigint"
        )
    inner_df = stage(sizes_df).selectExpr(
        "_stretch AS _inner",
        "_size",
        f"shiftright(_stretch, {BUCKET_BITS}) AS _stretch",
    )
    outer_df = _compute_bucket_offsets(
        inner_df.groupBy("_stretch").agg(F.sum("_size").alias("_size")), start
    )
    inner_offset_sql = "sum(_size) OVER (PARTITION BY _stretch ORDER BY _inner) - _size"
    joined_df = inner_df.join(outer_df, "_stretch")
    return stage(
        joined_df.selectExpr(
            "_inner AS _stretch", f"_start + {inner_offset_sql} AS _start"
        )
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``rank_no``.

    Spark also applies a row number limit before the shuffle, so a large group shuffles at most
    ``n`` rows from each task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the lowest keys, as a deterministic preview of a table."""
    return df.orderBy(*nulls_last([key])).limit(n)
