"""Read the extracts stored alongside the consolidated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.sources.extracts import read_extract_fields


def profile_csv_scan(
    spark: SparkSession, data_dir: str, max_rows: int | None = 25
) -> DataFrame:
    """Preview the first records of each extract, using its own separator and encoding."""
    extracts = spark.read.parquet(f"{data_dir}/extract_files.parquet")
    return read_extract_fields(extracts, F.col("sep"), F.col("encoding"), max_rows)
