"""Readers for the silver layer: one Parquet dataset per domain, partitioned by source file."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.domains import DOMAINS, Domain, Sources
from milepost.functions.paths import FILE_KEY, LINEAGE_COLUMNS, path_order
from milepost.functions.sqltext import column
from milepost.operators.frames import create_local_dataframe, stack
from milepost.operators.joins import skew_safe_join
from milepost.operators.ordering import number_rows
from milepost.runtime.filesystem import FileSystemPath, escape_glob, safe_folder_name
from milepost.runtime.threads import map_concurrently
from milepost.sources.csv_files import MAX_BROADCAST_FILES

# Added to every silver row alongside the lineage columns: source position and load number.
ORIGIN_COLUMNS = {"source_file_no": "int", "source_line_no": "bigint", "load_no": "int"}

METADATA_SCHEMA = (
    "source_file_name string, source_relative_path string, source_parent_folder string, "
    "row_count bigint, column_count int, columns array<string>, "
    "loaded_schema map<string, string>, read_strategy string, header array<string>, "
    "stored_as map<string, string>"
)

# A row ID stores the line number in this many low bits and the file rank in the high bits.
_LINE_BITS = 40


def domain_path(root: str, domain: str) -> str:
    return f"{root}/{safe_folder_name(domain)}"


def collision_alias(name: str) -> str:
    """Return the stored name for a source column with a case-insensitive name collision."""
    return f"{name}~{hashlib.sha256(name.encode()).hexdigest()[:8]}"


def list_stored_domains(spark: SparkSession, silver_dir: str) -> list[str]:
    return sorted(map(unquote, FileSystemPath(spark, silver_dir).names("[^_.]*")))


def empty_silver(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the columns common to all silver datasets."""
    column_types = dict.fromkeys(LINEAGE_COLUMNS, "string") | ORIGIN_COLUMNS
    return create_local_dataframe(
        spark, [], ", ".join(map(" ".join, column_types.items()))
    )


def read_silver(
    spark: SparkSession,
    silver_dir: str,
    domain: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a domain with the merged schema of its files, or only the given ``columns``.

    Names must match exactly, and missing columns are returned as null strings. A source column
    stored under its ``collision_alias`` also resolves by its original name, unless one of silver's
    own columns has that name.

    Raises ``FileNotFoundError`` if the domain was never loaded or its load is incomplete. A domain
    loaded with no rows returns an empty DataFrame.
    """
    path = domain_path(silver_dir, domain)
    dataset_dir = FileSystemPath(spark, path)
    has_partitions = dataset_dir.count(f"{FILE_KEY}=*")
    # Single-file loads write no _SUCCESS marker and have no _temporary directory while running.
    if not dataset_dir.count("_SUCCESS") and (
        dataset_dir.count("_temporary") or not has_partitions
    ):
        raise FileNotFoundError(f"Silver has no finished load of {domain}: {path}")
    reader = spark.read.option("mergeSchema", True)
    df = (
        reader.parquet(escape_glob(path)).drop(FILE_KEY)
        if has_partitions
        else empty_silver(spark)
    )
    if columns is None:
        metadata_columns = [*LINEAGE_COLUMNS, *ORIGIN_COLUMNS]
        columns = [
            *(name for name in df.columns if name not in metadata_columns),
            *metadata_columns,
        ]

    def resolve_column(name: str) -> Column:
        matches = [
            candidate
            for candidate in (name, collision_alias(name))
            if candidate in df.columns
        ]
        return column(matches[0]) if matches else F.lit(None).cast("string")

    return df.select(*(resolve_column(name).alias(name) for name in columns))


def list_stored_columns(spark: SparkSession, silver_dir: str, domain: str) -> list[str]:
    try:
        return read_silver(spark, silver_dir, domain).columns
    except FileNotFoundError:
        return []


def read_metadata(spark: SparkSession, metadata_dir: str) -> DataFrame:
    """Read the stored metadata for all ingested files."""
    if not FileSystemPath(spark, metadata_dir).exists():
        return create_local_dataframe(spark, [], METADATA_SCHEMA)
    return spark.read.json(
        escape_glob(metadata_dir), METADATA_SCHEMA, recursiveFileLookup=True
    )


def read_silver_sources(
    spark: SparkSession,
    silver_dir: str,
    feeds: Mapping[str, str] | None = None,
    allow_absent: bool = False,
) -> Sources:
    """Read the four domains as inputs for the gold jobs. ``feeds`` overrides the silver dataset
    names. With ``allow_absent``, a dataset that was never loaded is treated as empty.

    ``row_id`` is ordered by path, then line number. Files are ranked at read time rather than load
    time, so the order holds even if they arrived incrementally or out of order. As a result,
    ``row_id`` changes when files are added or removed; ``source_order`` sorts the same way but is
    stable.
    """

    def read_source(domain: Domain) -> DataFrame:
        string_columns = (*domain.columns, "source_relative_path", "reference_date")
        feed = (feeds or {}).get(domain.name, domain.feed)
        if (
            allow_absent
            and not FileSystemPath(spark, domain_path(silver_dir, feed)).exists()
        ):
            df = empty_silver(spark).withColumns(
                dict.fromkeys(domain.columns, F.lit(None))
            )
        else:
            df = read_silver(
                spark, silver_dir, feed, (*string_columns, "source_line_no")
            )
        return df.selectExpr(
            "source_line_no", *(f"string({name}) AS {name}" for name in string_columns)
        )

    domain_dfs = map_concurrently(spark, read_source, DOMAINS)
    files_df = stack(df.select("source_relative_path") for df in domain_dfs).distinct()
    file_ranks_df = number_rows(
        files_df, [path_order("source_relative_path")], "file_rank"
    )
    can_broadcast = file_ranks_df.count() <= MAX_BROADCAST_FILES

    def add_row_ids(df: DataFrame) -> DataFrame:
        return skew_safe_join(
            df, file_ranks_df, ["source_relative_path"], known_small=can_broadcast
        ).selectExpr(
            f"file_rank * {1 << _LINE_BITS}L + source_line_no AS row_id",
            "* EXCEPT (file_rank, source_line_no)",
            "struct(replace(source_relative_path, '/', chr(0)) AS path, source_line_no AS line)"
            " AS source_order",
        )

    return {
        domain.name: add_row_ids(df)
        for domain, df in zip(DOMAINS, domain_dfs, strict=True)
    }
