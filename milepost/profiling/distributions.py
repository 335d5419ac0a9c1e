"""Statistics for profile charts: frequent values, histograms and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.sqltext import identifier
from milepost.functions.text import MISSING_LABEL, null_if_missing, null_if_token
from milepost.operators.joins import skew_safe_join, with_size_stats
from milepost.operators.ordering import nulls_last, number_rows, top_n_per_group
from milepost.profiling.values import COLUMN_KEY, ValueCounts
from milepost.runtime.scratch import stage


def count_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct values with their frequency and rank; null tokens count as null."""
    counts = df.groupBy(null_if_token(column).alias("value")).agg(
        F.count("*").alias("row_count")
    )
    return number_rows(
        counts, nulls_last(["row_count", "value"], ["row_count"]), "rank_no"
    )


def get_most_frequent_values(value_counts: ValueCounts, count: int = 10) -> DataFrame:
    """Return each column's top values, grouping missing values and breaking ties by value."""
    label = F.coalesce("value", F.lit(MISSING_LABEL))
    # Merge the few representations of a missing value after the top-N selection; merging earlier
    # would shuffle all values again. Ranking them first ensures that none are filtered out.
    sort_order = [(label == MISSING_LABEL).desc(), F.desc("frequency"), F.col("value")]
    counts = (
        top_n_per_group(
            value_counts.rows,
            ["slot"],
            sort_order,
            count + len(value_counts.missing) + 2,
        )
        .groupBy("slot", label.alias("value"))
        .agg(F.sum("frequency").alias("row_count"))
    )
    ranked = top_n_per_group(
        counts, ["slot"], [F.desc("row_count"), F.col("value")], count
    )
    return value_counts.with_names(
        ranked.select("slot", "rank_no", "value", "row_count")
    )


def compute_histogram(value_counts: ValueCounts, bins: int = 30) -> DataFrame:
    """Count each column's numeric values in equal-width bins from min to max, keeping empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. A constant column's
    range is padded by 0.5 on each side. Columns without numeric values have no bins.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin")

    def edge_sql(index: str) -> str:
        return f"if({index} = {bins}, high, low + ({index}) * ((high - low) / {bins}))"

    numeric_values = stage(value_counts.numbers())
    padding = "if(min(number) = max(number), 0.5D, 0D)"
    bounds = with_size_stats(
        numeric_values.groupBy("slot").agg(
            F.expr(f"min(number) - {padding} AS low"),
            F.expr(f"max(number) + {padding} AS high"),
        )
    )
    # Estimate the bin by division, then correct values that rounding put on an edge's wrong side.
    estimated_bin = F.expr(
        f"try_cast(try_divide(number - low, high - low) * {bins} AS INT) + 1"
    )
    bin_no = F.expr(
        f"if(guess <= {bins} AND number >= {edge_sql('guess - 1')} AND number < {edge_sql('guess')}, guess,"
        f" size(filter(sequence(0, {bins - 1}), no -> {edge_sql('no')} <= number)))"
    )
    binned = (
        skew_safe_join(numeric_values, bounds, ["slot"], "inner")
        .withColumn("guess", estimated_bin)
        .select(*bounds.columns, bin_no.alias("bin_no"), "frequency")
    )
    empty_bins = bounds.selectExpr(
        "*", f"explode(sequence(1, {bins})) AS bin_no", "0L AS frequency"
    )
    return value_counts.with_names(
        binned.unionByName(empty_bins)
        .groupBy(*bounds.columns, "bin_no")
        .agg(F.sum("frequency").alias("row_count"))
        .selectExpr(
            "slot",
            "bin_no",
            f"{edge_sql('bin_no - 1')} AS lower_edge",
            f"{edge_sql('bin_no')} AS upper_edge",
            "row_count",
        )
    )


def distributions(
    value_counts: ValueCounts, top: int = 10, bins: int = 30
) -> DataFrame:
    """Union the most frequent values and histogram bins, with ``kind`` set to ``top`` or ``bin``."""
    top_values = get_most_frequent_values(value_counts, top).selectExpr(
        "*", "'top' AS kind", "rank_no AS item_no"
    )
    histogram = compute_histogram(value_counts, bins).selectExpr(
        "*", "'bin' AS kind", "bin_no AS item_no"
    )
    return top_values.unionByName(histogram, allowMissingColumns=True).select(
        *COLUMN_KEY, "kind", "item_no", "value", "lower_edge", "upper_edge", "row_count"
    )


def compute_drift(df: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """Compute the null share, number of new values and ``distance`` per period and column.

    ``distance`` is the total variation distance from the preceding period's distribution, from 0
    to 1. It equals the sum of the share increases, so values that disappeared need no rows.
    """
    unpivoted = df.unpivot(
        [period], list(map(identifier, columns)), "column_name", "value"
    )
    counts = unpivoted.groupBy(
        period, "column_name", null_if_missing("value").alias("value")
    ).count()
    period_totals = (
        df.groupBy(period)
        .agg(F.count("*").alias("row_count"))
        .withColumn("column_name", F.explode(F.lit(list(columns))))
        .withColumn(
            "preceding",
            F.lag(period).over(Window.partitionBy("column_name").orderBy(period)),
        )
    )
    value_window = Window.partitionBy("column_name", "value").orderBy(period)
    shares = (
        skew_safe_join(
            counts, with_size_stats(period_totals), [period, "column_name"], "inner"
        )
        .withColumn("share", F.col("count") / F.col("row_count"))
        .withColumns(
            {
                "last_seen": F.lag(period).over(value_window),
                "last_share": F.lag("share").over(value_window),
            }
        )
    )
    share_increase = "greatest(share - if(last_seen = preceding, last_share, 0), 0)"
    return shares.groupBy(period, "column_name").agg(
        F.max("row_count").alias("row_count"),
        F.expr("sum(if(value IS NULL, share, 0)) AS null_share"),
        F.expr("count_if(value IS NOT NULL AND last_seen IS NULL) AS new_values"),
        F.expr(
            f"if(max(preceding) IS NULL, NULL, least(sum({share_increase}), 1)) AS distance"
        ),
    )
