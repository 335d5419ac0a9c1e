"""Exact quantiles and moments of weighted values, for groups that don't fit in one task.

Weights are frequencies: a row's value counts that many times. Groups and values must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.joins import skew_safe_join
from milepost.runtime.scratch import stage

# Sorted values are split into buckets of at most 2 ** 12 rows.
_BUCKET_BITS = 12

# Scaling by this factor keeps any sum of finite values from overflowing.
_DOWNSCALE_FACTOR_SQL = "pow(2, -100)"


def describe_weighted(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``count``, ``mean``, sample ``std``, ``min``, ``max`` and named quantiles per group.

    Quantiles are interpolated linearly. Spark's ``percentile`` keeps all of a group's distinct
    values in one task's memory. Instead, values are sorted globally and bucketed. A group's weight
    per bucket identifies the buckets that contain a target rank, and only those are searched.
    """
    values_df = df.select(
        *group_cols,
        F.col(value_col).alias("_value"),
        F.col(weight_col).alias("_weight"),
    )
    bucket_id = F.shiftright(F.monotonically_increasing_id(), _BUCKET_BITS)
    bucketed_df = stage(values_df.orderBy("_value").withColumn("_run", bucket_id))
    ranks = {
        name: f"((_total - 1) * {float(quantile)}D)"
        for name, quantile in quantiles.items()
    }
    summary_df = stage(_summarize_buckets(bucketed_df, group_cols, ranks))
    centres_df = summary_df.filter("_start = 0").select(
        *group_cols, "_centre", "_scale"
    )
    quantiles_df = _compute_quantiles(bucketed_df, summary_df, group_cols, ranks)
    return _compute_moments(bucketed_df, centres_df, group_cols).join(
        quantiles_df, list(group_cols)
    )


def _summarize_buckets(
    bucketed_df: DataFrame, group_cols: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return each group's first bucket and the buckets that contain a target rank.

    Each row has the cumulative weight of the preceding buckets, the group's ``_scale`` (a power of
    two near its largest magnitude) and its ``_centre`` (the approximate mean in that unit). Scaling
    keeps sums and squares within the range of a double.
    """
    group_window = f"OVER (PARTITION BY {', '.join(group_cols)})"
    cumulative_window = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY _run)"
    rank_predicates = (
        f"_start <= ceil({r}) AND _start + _size > floor({r})" for r in ranks.values()
    )
    scaled_sum = (
        f"if(_scale > 1e200, _shrunk / _scale / {_DOWNSCALE_FACTOR_SQL}, _sum / _scale)"
    )
    return (
        bucketed_df.groupBy(*group_cols, "_run")
        .agg(
            F.expr("sum(_weight) AS _size"),
            F.expr("sum(_weight * _value) AS _sum"),
            F.expr(f"sum(_weight * (_value * {_DOWNSCALE_FACTOR_SQL})) AS _shrunk"),
            F.expr("max(abs(_value)) AS _peak"),
        )
        .selectExpr(
            *group_cols,
            "_run",
            "_size",
            f"sum(_size) {cumulative_window} - _size AS _start",
            f"sum(_size) {group_window} AS _total",
            f"sum(_sum) {group_window} AS _sum",
            f"sum(_shrunk) {group_window} AS _shrunk",
            f"pow(2, least(zeroifnull(floor(log2(max(_peak) {group_window}))), 1023)) AS _scale",
        )
        .filter(" OR ".join(["_start = 0", *rank_predicates]))
        .withColumn("_centre", F.expr(f"{scaled_sum} / _total"))
    )


def _compute_moments(
    values_df: DataFrame, centres_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute moments on centred data: a running variance loses precision on large, close values."""
    deviation = "(_value / _scale - _centre)"
    deviation_sum = f"sum(_weight * {deviation})"
    sum_of_squares = (
        f"sum(_weight * pow({deviation}, 2)) - pow({deviation_sum}, 2) / sum(_weight)"
    )
    variance = f"try_divide(greatest({sum_of_squares}, 0), sum(_weight) - 1)"
    return (
        skew_safe_join(values_df, centres_df, group_cols, "inner")
        .groupBy(*group_cols)
        .agg(
            F.expr(
                f"(max(_centre) + {deviation_sum} / sum(_weight)) * max(_scale) AS mean"
            ),
            F.expr("sum(_weight) AS count"),
            F.expr(f"sqrt({variance}) * max(_scale) AS std"),
            F.expr("min(_value) AS min"),
            F.expr("max(_value) AS max"),
        )
    )


def _compute_quantiles(
    bucketed_df: DataFrame,
    summary_df: DataFrame,
    group_cols: Sequence[str],
    ranks: Mapping[str, str],
) -> DataFrame:
    def interpolate_sql(rank: str) -> str:
        lower, upper = (
            f"min(if(_end > {round_fn}({rank}), _value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        fraction = f"max({rank} - floor({rank}))"
        mixed_sign_sql = f"{lower} * (1 - {fraction}) + {upper} * {fraction}"
        same_sign_sql = f"{lower} + ({upper} - {lower}) * {fraction}"
        return f"if({lower} < 0 AND {upper} > 0, {mixed_sign_sql}, {same_sign_sql})"

    bucket_window = Window.partitionBy(*group_cols, "_run").orderBy("_value")
    return (
        bucketed_df.join(summary_df, [*group_cols, "_run"])
        .repartition(*group_cols)
        .withColumn("_end", F.col("_start") + F.sum("_weight").over(bucket_window))
        .groupBy(*group_cols)
        .agg(
            *(F.expr(interpolate_sql(rank)).alias(name) for name, rank in ranks.items())
        )
    )
