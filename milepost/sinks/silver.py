"""Silver layer writers. Both data and metadata are partitioned by domain and source file."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.paths import FILE_KEY
from milepost.runtime.filesystem import require_replaceable
from milepost.sources.silver import domain_path, empty_silver


class Replace(Enum):
    """Partition overwrite mode: replace the whole domain or only the partitions being written."""

    DOMAIN = "static"
    FILES = "dynamic"


def write_by_file(
    df: DataFrame, file_format: str, root: str, domain: str, overwrite_mode: Replace
) -> None:
    """Write one domain's rows partitioned by ``FILE_KEY``, leaving other domains unchanged."""
    path = domain_path(root, domain)
    require_replaceable(df.sparkSession, path, f"{FILE_KEY}=*")
    df.write.save(
        path,
        file_format,
        "overwrite",
        FILE_KEY,
        partitionOverwriteMode=overwrite_mode.value,
    )


def clear_file(
    spark: SparkSession, silver_dir: str, domain: str, file_key: str
) -> None:
    """Overwrite a source file's partition with an empty dataset.

    Dynamic overwrite (``Replace.FILES``) would leave stale rows for a file that is now empty.
    """
    path = f"{domain_path(silver_dir, domain)}/{FILE_KEY}={file_key}"
    empty_silver(spark).write.parquet(path, mode="overwrite")
