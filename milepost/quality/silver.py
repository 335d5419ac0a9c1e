"""Per-source-file statistics computed from the stored silver rows to verify a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.cleaning.rules import get_cleaning_rules
from milepost.domains import VICTIMS
from milepost.functions.paths import LINEAGE_COLUMNS
from milepost.functions.sqltext import identifier, literals, literal_at_index
from milepost.operators.frames import stack
from milepost.runtime.threads import map_concurrently
from milepost.sources.silver import (
    empty_silver,
    read_metadata,
    read_silver,
    list_stored_domains,
)

_PATH_COLUMN = "source_relative_path"


def compute_file_counts(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Return the domain, file number, row count and load number of each non-empty source file."""
    group_cols = [_PATH_COLUMN, "domain_name", "source_file_no", "load_no"]
    silver_df = stack(
        table.select(*group_cols) for table in _read_silver_tables(spark, silver_dir)
    )
    counts = silver_df.groupBy(*group_cols).count()
    return counts.selectExpr(
        _PATH_COLUMN,
        "domain_name",
        "source_file_no AS file_no",
        "count AS row_count",
        "load_no",
    )


def compute_column_counts(
    spark: SparkSession, silver_dir: str, metadata_dir: str
) -> DataFrame:
    """Return row, null and distinct counts for each file's source and derived columns.

    A header name that exactly matches a lineage or derived column resolves to that column.
    """
    tables = _read_silver_tables(spark, silver_dir)
    column_names = sorted({name for table in tables for name in table.columns})
    # Grouping by path hash and column index is far cheaper than by path and column name.
    file_hash_expr = f"xxhash64({_PATH_COLUMN}) AS file"

    def unpivot(table: DataFrame) -> DataFrame:
        column_indexes = ", ".join(
            str(column_names.index(name)) for name in table.columns
        )
        values = ", ".join(f"string({identifier(name)})" for name in table.columns)
        return (
            table.selectExpr(file_hash_expr, f"array({values}) AS cells")
            .selectExpr("file", "posexplode_outer(cells) AS (no, value)")
            .selectExpr("file", f"get(array({column_indexes}), no) AS slot", "value")
        )

    counts = (
        stack(map(unpivot, tables))
        .groupBy("file", "slot", "value")
        .count()
        .groupBy(
            "file", F.expr(literal_at_index(column_names, "slot")).alias("stored_name")
        )
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
        )
    )
    non_lineage_expr = f"array_except(columns, array({literals(LINEAGE_COLUMNS)}))"
    column_name = F.col("column_name")
    is_reserved = column_name.isin(
        *LINEAGE_COLUMNS, *get_cleaning_rules(VICTIMS.legacy_feed).indicators
    )
    stored_alias = F.when(~is_reserved, F.try_element_at("stored_as", column_name))
    file_columns = (
        read_metadata(spark, metadata_dir)
        .selectExpr(
            file_hash_expr,
            "stored_as",
            f"explode(array_union(header, {non_lineage_expr})) AS column_name",
        )
        .withColumn("stored_name", F.coalesce(stored_alias, column_name))
    )
    lineage = stack(table.select(*LINEAGE_COLUMNS) for table in tables).distinct()
    other_lineage_cols = [name for name in LINEAGE_COLUMNS if name != _PATH_COLUMN]
    return (
        counts.join(file_columns, ["file", "stored_name"])
        .join(lineage.selectExpr("*", file_hash_expr), "file")
        .select(
            _PATH_COLUMN,
            "column_name",
            *other_lineage_cols,
            "row_count",
            "null_count",
            "distinct_count",
        )
    )


def _read_silver_tables(spark: SparkSession, silver_dir: str) -> list[DataFrame]:
    domains = list_stored_domains(spark, silver_dir)
    tables = map_concurrently(
        spark, lambda domain: read_silver(spark, silver_dir, domain), domains
    )
    return tables or [empty_silver(spark)]
