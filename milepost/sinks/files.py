"""Writers for plain Parquet and CSV output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from milepost.runtime.filesystem import escape_glob, require_replaceable
from milepost.runtime.scratch import scratch_path


def write_dataset(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a new Parquet dataset, by default to scratch space, and read it back."""
    spark = df.sparkSession
    path = path or scratch_path(spark, "dataset")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def write_report(df: DataFrame, path: str) -> None:
    """Write a small report (e.g. one row per column) as one CSV file, overwriting prior output."""
    require_replaceable(df.sparkSession, path, "part-*.csv")
    df.coalesce(1).write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
