"""Build a full profile of multiple datasets and export it as CSV reports."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.packed import PackedDatasets
from milepost.profiling import summaries
from milepost.profiling.values import COLUMN_KEY, ValueCounts
from milepost.runtime.filesystem import safe_folder_name
from milepost.runtime.scratch import stage
from milepost.runtime.threads import map_concurrently
from milepost.sinks.files import write_report


@dataclass(frozen=True)
class Profile:
    """Profiling results and the reports derived from them.

    ``columns`` holds all metrics, one row per dataset and column. ``values`` holds the value
    counts, so frequent values and histograms can be computed without rescanning the datasets.
    """

    dataset_names: tuple[str, ...]
    values: ValueCounts
    columns: DataFrame

    def figures(self) -> DataFrame:
        """Return the metrics from all reports as a single DataFrame."""
        count_columns = [
            "row_count",
            "duplicate_rows",
            "null_count",
            "null_pct",
            "distinct_count",
        ]
        return self.columns.select(
            *COLUMN_KEY, *count_columns, "inferred_type", *summaries.STATISTIC_COLUMNS
        )

    def overview(self) -> DataFrame:
        return summaries.summarize_datasets(self.columns).orderBy("dataset_name")

    def nulls(self, dataset: str) -> DataFrame:
        metrics = ["null_count", "null_pct", "non_null_count", "distinct_count"]
        return _build_report(self.columns, dataset, "rank_no", metrics)

    def column_types(self, dataset: str) -> DataFrame:
        return _build_report(
            self.columns, dataset, "column_no", ["storage_type", "inferred_type"]
        )

    def descriptive_stats(self, dataset: str) -> DataFrame:
        """Return statistics per column, or no rows if the dataset has no numeric values."""
        stats_df = summaries.filter_numeric_datasets(self.columns.coalesce(1))
        return _build_report(
            stats_df, dataset, "column_no", summaries.STATISTIC_COLUMNS
        )

    def export(self, output_dir: str) -> None:
        """Write ``overview_summary`` and three reports per dataset, each as a CSV folder."""
        reports = {"overview_summary": self.overview()}
        for dataset, prefix in _report_prefixes(self.dataset_names).items():
            reports[f"{prefix}_nulls"] = self.nulls(dataset)
            reports[f"{prefix}_column_types"] = self.column_types(dataset)
            reports[f"{prefix}_descriptive_stats"] = self.descriptive_stats(dataset)

        def export_report(name: str) -> None:
            write_report(reports[name], f"{output_dir}/{safe_folder_name(name)}")

        map_concurrently(self.columns.sparkSession, export_report, reports)


def build_profile(packed: PackedDatasets, infer_date_formats: bool = False) -> Profile:
    """Profile the datasets, counting column values and row hashes in a single pass."""
    staged_counts = ValueCounts.of(packed, of_row=summaries.row_digest()).staged()
    value_counts = replace(staged_counts, rows=staged_counts.rows.filter("slot >= 0"))
    hash_counts_df = staged_counts.rows.filter("slot < 0").selectExpr(
        "-1 - slot", "frequency"
    )
    sizes_df = summaries.count_duplicates(
        packed, hash_counts_df.toDF("dataset_no", "count")
    )
    types_df = summaries.infer_likely_types(value_counts, infer_date_formats)
    metrics_df = (
        summaries.count_nulls_and_distinct(value_counts)
        .join(types_df.drop("row_count", "numeric_count"), COLUMN_KEY)
        .join(summaries.compute_numeric_statistics(value_counts), COLUMN_KEY)
        .join(value_counts.columns, COLUMN_KEY)
        .join(sizes_df, "dataset_name")
    )
    return Profile(tuple(packed.schemas), value_counts, stage(metrics_df))


def _build_report(
    metrics_df: DataFrame, dataset: str, order_by: str, metrics: list[str]
) -> DataFrame:
    """Select a dataset's metrics. One row per column is small enough to sort in one partition."""
    dataset_df = metrics_df.filter(F.col("dataset_name") == dataset).coalesce(1)
    return dataset_df.sortWithinPartitions(order_by).select("column_name", *metrics)


def _report_prefixes(datasets: Iterable[str]) -> dict[str, str]:
    """Lowercase each name, replace spaces with underscores and add a numeric suffix on collision."""
    prefixes: dict[str, str] = {}
    for dataset in sorted(datasets):
        prefix = base_prefix = dataset.lower().replace(" ", "_")
        suffix = 1
        while prefix in prefixes.values():
            suffix += 1
            prefix = f"{base_prefix}_{suffix}"
        prefixes[dataset] = prefix
    return prefixes
