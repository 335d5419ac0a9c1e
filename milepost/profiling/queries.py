"""Profiling queries over a folder of combined deliveries. Only source data columns are profiled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.domains import (
    ACCIDENTS,
    DOMAINS,
    LOCALITIES,
    ROAD_ATTRIBUTES,
    VEHICLES,
    VICTIMS,
    Domain,
)
from milepost.operators.packed import pack_datasets
from milepost.profiling import distributions, sketches, summaries
from milepost.profiling.values import Datasets, ValueCounts
from milepost.sources.deliveries import read_domain


def read_datasets(spark: SparkSession, data_dir: str, *domains: Domain) -> Datasets:
    """Read the data columns of the given domains, defaulting to all four."""
    return {
        domain.name: read_domain(spark, data_dir, domain).select(*domain.columns)
        for domain in domains or DOMAINS
    }


def _read_value_counts(
    spark: SparkSession, data_dir: str, *domains: Domain, **options
) -> ValueCounts:
    return ValueCounts.of(
        pack_datasets(read_datasets(spark, data_dir, *domains)), **options
    )


def null_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values in every column of every domain."""
    return summaries.count_nulls_and_distinct(_read_value_counts(spark, data_dir))


def type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's likely type: numeric, date or categorical."""
    return summaries.infer_likely_types(
        _read_value_counts(spark, data_dir, missing=(), counted=False)
    )


def descriptive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each column's numeric values."""
    stats_df = summaries.compute_numeric_statistics(
        _read_value_counts(spark, data_dir, missing=())
    )
    return summaries.filter_numeric_datasets(stats_df)


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize size, duplicate rows and missing values in one row per domain."""
    return summaries.overview(read_datasets(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each distinct value of the foreign-vehicle flag, most frequent first."""
    vehicles_df = read_domain(spark, data_dir, VEHICLES)
    return distributions.count_values(vehicles_df, "ind_veic_estrangeiro")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each accident column."""
    return distributions.get_most_frequent_values(
        _read_value_counts(spark, data_dir, ACCIDENTS)
    ).drop("dataset_name")


def numeric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms for the accident and locality columns with numeric values."""
    return distributions.compute_histogram(
        _read_value_counts(spark, data_dir, ACCIDENTS, LOCALITIES, missing=())
    )


def top_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's top 15 columns by missing value count, excluding those with none."""
    null_counts_df = summaries.count_missing_values(read_datasets(spark, data_dir))
    return summaries.top_columns(null_counts_df.filter("null_count > 0"), "null_count")


def top_distinct_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's top 15 columns by distinct count."""
    return summaries.top_columns(null_summary(spark, data_dir), "distinct_count")


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in categorical accident columns between consecutive deliveries."""
    monitored_columns = (*ROAD_ATTRIBUTES, "tp_acidente", "cond_meteorologica")
    return distributions.compute_drift(
        read_domain(spark, data_dir, ACCIDENTS), "reference_date", monitored_columns
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality without shuffling its values."""
    return sketches.estimate_distinct(read_datasets(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric column's quartiles without shuffling its values."""
    return sketches.estimate_quartiles(read_datasets(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which values occur in at least 1% of victim rows, to find hot keys and placeholders."""
    return sketches.estimate_frequent_values(
        read_datasets(spark, data_dir, VICTIMS)
    ).drop("dataset_name")
