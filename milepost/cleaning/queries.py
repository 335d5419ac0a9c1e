"""Cleaning queries over a directory of unioned deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.cleaning.copies import cast_and_deduplicate
from milepost.cleaning.date_formats import KNOWN_FORMATS, guess_dates
from milepost.cleaning.rules import clean
from milepost.domains import ACCIDENTS, DOMAINS, PEOPLE_COUNTS, VICTIMS
from milepost.functions.dates import parse_date_with_formats, first_matching_format
from milepost.functions.text import normalize_flag
from milepost.operators.frames import stack
from milepost.sinks.files import write_dataset
from milepost.sources.deliveries import read_domain


def clean_vitimas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return victim rows with normalized flags, numeric counts, and injury and death indicators."""
    victims_df = read_domain(spark, data_dir, VICTIMS)
    selected_df = victims_df.select(
        "row_id", "num_acidente", *VICTIMS.flags, *PEOPLE_COUNTS
    )
    return clean(selected_df, VICTIMS.legacy_feed)


def flag_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized value and row count for each raw value of each yes/no flag."""
    flags_df = stack(
        read_domain(spark, data_dir, domain)
        .unpivot([], list(domain.flags), "column_name", "raw_value")
        .withColumn("table_name", F.lit(domain.name))
        for domain in DOMAINS
    )
    keys = ["table_name", "column_name", "raw_value"]
    counts_df = flags_df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return counts_df.select(
        *keys, normalize_flag("raw_value").alias("clean_value"), "row_count"
    )


def silver_typed_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast and deduplicate victim rows, then write them to ``output`` or a scratch directory."""
    victims_df = read_domain(spark, data_dir, VICTIMS)
    return write_dataset(cast_and_deduplicate(victims_df, VICTIMS), output)


def multi_format_dates(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = KNOWN_FORMATS
) -> DataFrame:
    """Parse accident dates with the first match in ``formats``; return the date and the format."""
    return read_domain(spark, data_dir, ACCIDENTS).select(
        "row_id",
        parse_date_with_formats("data_acidente", formats).alias("data"),
        first_matching_format("data_acidente", formats).alias("matched_format"),
    )


def date_format_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accident and victim dates using formats inferred per source file."""
    dates_df = stack(
        read_domain(spark, data_dir, domain).select(
            F.lit(domain.name).alias("table_name"),
            "row_id",
            "source_relative_path",
            "data_acidente",
        )
        for domain in (ACCIDENTS, VICTIMS)
    )
    return guess_dates(
        dates_df, "data_acidente", ["table_name", "source_relative_path"]
    )
