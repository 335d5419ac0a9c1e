"""Exact summaries per column and per dataset."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.cleaning.date_formats import with_inferred_date
from milepost.functions.dates import parse_iso_date
from milepost.functions.numbers import as_number, percentage
from milepost.functions.text import MISSING_TOKENS, null_if_token_sql
from milepost.operators.frames import create_local_dataframe
from milepost.operators.ordering import top_n_per_group
from milepost.operators.packed import PackedDatasets, pack_datasets
from milepost.operators.quantiles import describe_weighted
from milepost.profiling.values import (
    COLUMN_KEY,
    Datasets,
    ValueCounts,
    aggregate_columns,
    count_rows_where,
)

DATASET_SIZE_COLUMNS = ["dataset_name", "row_count", "column_count", "duplicate_rows"]
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTIC_COLUMNS = [
    "numeric_count",
    "mean",
    "std",
    "min_value",
    *QUARTILES,
    "max_value",
]

# Infer a type when at least this percentage of all rows, including missing values, parses as it.
TYPE_THRESHOLD_PCT = 90


def count_missing_values(datasets: Datasets) -> DataFrame:
    """Count missing values per column. Unlike ``count_nulls_and_distinct``, this shuffles no values."""
    return aggregate_columns(datasets, null_count="count(*) - count({0})")


def count_nulls_and_distinct(value_counts: ValueCounts) -> DataFrame:
    """Count missing and distinct values per column, ranking each dataset's columns by null count."""
    counts_df = value_counts.per_column(
        null_count=count_rows_where(F.col("value").isNull()),
        row_count=F.sum("frequency"),
        distinct_count=F.count("value"),
    )
    null_count = F.col("null_count")
    row_count = F.col("row_count")
    rank_window = Window.partitionBy("dataset_name").orderBy(
        null_count.desc(), "column_name"
    )
    return counts_df.select(
        *COLUMN_KEY,
        null_count,
        percentage(null_count, row_count).alias("null_pct"),
        (row_count - null_count).alias("non_null_count"),
        "distinct_count",
        F.row_number().over(rank_window).alias("rank_no"),
    )


def infer_likely_types(
    value_counts: ValueCounts, infer_date_formats: bool = False
) -> DataFrame:
    """Infer each column's likely type: numeric, date or categorical.

    Only ISO dates are recognized by default. ``infer_date_formats`` accepts any date that a load
    with format inference could parse.
    """
    if infer_date_formats:
        value_counts = replace(
            value_counts, rows=with_inferred_date(value_counts.rows, "value", "day")
        )
    parsed_date = F.col("day") if infer_date_formats else parse_iso_date("value")
    counts_df = value_counts.per_column(
        row_count=F.sum("frequency"),
        numeric_count=count_rows_where(as_number("value").isNotNull()),
        date_count=count_rows_where(parsed_date.isNotNull()),
    )
    threshold = F.greatest(F.col("row_count") * TYPE_THRESHOLD_PCT, F.lit(1))
    return counts_df.withColumn(
        "inferred_type",
        F.when(F.col("numeric_count") * 100 >= threshold, "probably_numeric")
        .when(F.col("date_count") * 100 >= threshold, "probably_datetime")
        .otherwise("string_or_categorical"),
    )


def compute_numeric_statistics(value_counts: ValueCounts) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each column's numeric values."""
    stats_df = describe_weighted(
        value_counts.numbers(), ["slot"], "number", "frequency", QUARTILES
    )
    return (
        value_counts.columns.join(stats_df, "slot", "left")
        .withColumnsRenamed({"min": "min_value", "max": "max_value"})
        .withColumn("numeric_count", F.coalesce("count", F.lit(0)))
        .select(*COLUMN_KEY, *STATISTIC_COLUMNS)
    )


def filter_numeric_datasets(stats_df: DataFrame) -> DataFrame:
    """Filter out datasets with no numeric values in any column."""
    max_numeric_count = F.max("numeric_count").over(Window.partitionBy("dataset_name"))
    return (
        stats_df.withColumn("_most", max_numeric_count)
        .filter("_most > 0")
        .drop("_most")
    )


def row_digest() -> Column:
    """Hash a packed row to avoid shuffling long strings, treating all missing values as equal."""
    normalized_cells = F.expr(
        f"transform(cells, cell -> {null_if_token_sql('cell', MISSING_TOKENS)})"
    )
    return F.sha2(F.to_json(normalized_cells), 256)


def count_duplicates(
    packed: PackedDatasets, hash_counts_df: DataFrame | None = None
) -> DataFrame:
    """Return the row, column and duplicate counts per dataset. First occurrences aren't duplicates.

    ``hash_counts_df`` can supply the precomputed ``dataset_no`` and ``count`` of each ``row_digest``.
    """
    if hash_counts_df is None:
        hash_counts_df = packed.rows.groupBy(
            "dataset_no", F.unhex(row_digest())
        ).count()
    counts_df = hash_counts_df.groupBy("dataset_no").agg(
        F.sum("count").alias("row_count"), F.expr("sum(count - 1) AS duplicate_rows")
    )
    datasets_df = create_local_dataframe(
        packed.rows.sparkSession,
        (
            (dataset_no, name, len(schema))
            for dataset_no, (name, schema) in enumerate(packed.schemas.items())
        ),
        "dataset_no int, dataset_name string, column_count int",
    )
    return (
        datasets_df.coalesce(1)
        .join(counts_df, "dataset_no", "left")
        .fillna(0)
        .select(*DATASET_SIZE_COLUMNS)
    )


def overview(datasets: Datasets) -> DataFrame:
    """Summarize size, duplicate rows and missing values in one row per dataset."""
    null_counts_df = count_missing_values(datasets)
    return summarize_datasets(
        null_counts_df.join(count_duplicates(pack_datasets(datasets)), "dataset_name")
    )


def summarize_datasets(metrics_df: DataFrame) -> DataFrame:
    """Aggregate per-column rows with ``null_count`` and dataset-level counts into an overview."""
    return metrics_df.groupBy(*DATASET_SIZE_COLUMNS).agg(
        F.count_if(F.col("null_count") > 0).cast("int").alias("columns_with_nulls"),
        percentage(F.max("null_count"), F.col("row_count")).alias("max_null_pct"),
    )


def top_columns(counts_df: DataFrame, metric: str, limit: int = 15) -> DataFrame:
    """Return each dataset's top ``limit`` columns by ``metric``, breaking ties by column name."""
    ranked_df = top_n_per_group(
        counts_df, ["dataset_name"], [F.desc(metric), F.col("column_name")], limit
    )
    return ranked_df.select("dataset_name", "rank_no", "column_name", metric)
