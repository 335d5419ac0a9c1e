"""Single-pass approximate profiling. Only a fixed-size sketch per column and task is shuffled."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.text import MISSING_LABEL, null_if_missing
from milepost.operators.packed import pack_datasets
from milepost.profiling.summaries import QUARTILES
from milepost.profiling.values import (
    COLUMN_KEY,
    Datasets,
    ValueCounts,
    aggregate_columns,
)

# 2 ** 14 registers give a standard error of 0.8%, and negligible error at low cardinality.
_HLL_PRECISION = 14


def distinct_sketch_sql(column: str) -> str:
    """Return SQL for a mergeable HyperLogLog sketch of a string column's non-null values."""
    # Hash the values first because the sketch ignores empty strings.
    return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_HLL_PRECISION})"


def estimate_distinct(datasets: Datasets) -> DataFrame:
    """Return the exact non-missing count and approximate distinct count of each column."""
    estimate_sql = f"hll_sketch_estimate({distinct_sketch_sql('{0}')})"
    return aggregate_columns(
        datasets, non_null_count="count({0})", distinct_estimate=estimate_sql
    )


def estimate_quartiles(datasets: Datasets, rank_error: float = 0.0005) -> DataFrame:
    """Return each numeric column's exact min and max, and quartiles accurate to ``rank_error``."""
    value_counts = ValueCounts.of(pack_datasets(datasets), missing=(), counted=False)
    accuracy = math.ceil(1 / rank_error)
    stats_df = (
        value_counts.numbers()
        .groupBy("slot")
        .agg(
            F.count("*").alias("numeric_count"),
            F.min("number").alias("min_value"),
            F.percentile_approx("number", list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
            F.max("number").alias("max_value"),
        )
    )
    quartiles = [
        F.get("quartiles", index).alias(name) for index, name in enumerate(QUARTILES)
    ]
    return value_counts.with_names(
        stats_df.select("slot", "numeric_count", "min_value", *quartiles, "max_value")
    )


def estimate_frequent_values(datasets: Datasets, support: float = 0.01) -> DataFrame:
    """Return all values with a relative frequency of at least ``support``, and none below half that.

    The frequent-items sketch is sized to bound the count error at a quarter of the support, and
    the filter threshold is the midpoint of the two limits.
    """

    def fill_missing(name: str) -> Column:
        return F.coalesce(null_if_missing(name), F.lit(MISSING_LABEL))

    top_k_sql = (
        f"approx_top_k({{0}}, {math.ceil(2 / support)}, {math.ceil(16 / support)})"
    )
    candidates_df = aggregate_columns(
        datasets, fill_missing, frequent=top_k_sql, total_rows="count(*)"
    ).selectExpr(
        *COLUMN_KEY, "inline(frequent) AS (value, count_estimate)", "total_rows"
    )
    return candidates_df.filter(
        F.col("count_estimate") >= F.col("total_rows") * (0.75 * support)
    )
