"""Validate the key constraints that a database would enforce but Parquet can't."""

from __future__ import annotations

import functools
import itertools
import operator
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.sqltext import literal, literals
from milepost.operators.frames import stack
from milepost.star.facts import Tables
from milepost.star.schema import Dimension, Fact, Table

# Each 64-bit word is a bitmap of 2 ** 6 consecutive key values.
_WORD_BITS = 6


class UnresolvedKeysError(ValueError):
    """Raised when fact rows reference members that are missing from their dimensions."""


def any_null(keys: Sequence[str]) -> Column:
    return functools.reduce(operator.or_, (F.col(key).isNull() for key in keys))


def null_key_names(keys: Sequence[str]) -> Column:
    """Concatenate the names of a row's null keys, for use as its quarantine reason."""
    return F.concat_ws(", ", *(F.when(F.col(key).isNull(), key) for key in keys))


def count_null_keys(table_name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the nulls in each key column and flag whether the table is free of null keys."""
    counts_df = df.selectExpr(
        "count(*) AS fact_rows", *(f"count_if({key} IS NULL) AS {key}" for key in keys)
    )
    status_df = counts_df.selectExpr("*", f"{' + '.join(keys)} = 0 AS table_passed")
    unpivoted_df = status_df.unpivot(
        ["fact_rows", "table_passed"], list(keys), "key_column", "null_count"
    )
    table_name_column = F.lit(table_name).alias("table_name")
    return unpivoted_df.select(
        table_name_column, "key_column", "fact_rows", "null_count", "table_passed"
    )


def require_resolved_keys(table_name: str, df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``UnresolvedKeysError`` if any key contains nulls, listing each non-zero null count."""
    violations = (
        count_null_keys(table_name, df, keys).filter("null_count > 0").collect()
    )
    if violations:
        details = ", ".join(
            f"{row.key_column} in {row.null_count} rows" for row in violations
        )
        raise UnresolvedKeysError(f"{table_name} has unresolved keys: {details}")


def audit_keys(table_dfs: Tables, tables: Sequence[Table]) -> DataFrame:
    """Count primary and foreign key violations, plus duplicate natural keys as a warning.

    Each table is scanned once, and a single shuffle counts occurrences of each key value per table.
    Unreferenced keys, such as fact primary keys, need no per-value count: their violations equal
    the row count minus the distinct count, which is tracked in a bitmap.
    """
    primary_keys = [table.key for table in tables]

    def get_foreign_keys(table: Table) -> list[str]:
        return table.foreign_keys if isinstance(table, Fact) else []

    def unpivot_keys(table_no: int, table: Table) -> DataFrame:
        pairs = (
            f"{primary_keys.index(key)}, bigint({key})"
            for key in [table.key, *get_foreign_keys(table)]
        )
        stack_sql = f"stack({1 + len(get_foreign_keys(table))}, {', '.join(pairs)}) AS (key_no, value)"
        return table_dfs[table.name].selectExpr(f"{table_no} AS table_no", stack_sql)

    def build_violation_exprs(table_no: int, table: Table) -> Iterator[str]:
        excess_rows = "own_rows - coalesce(bit_count(own_values), 0)"
        yield _violation_struct_sql(
            table,
            table.key,
            "primary_key",
            f"if(key_no = {table_no}, {excess_rows}, 0)",
        )
        for key in get_foreign_keys(table):
            is_orphan = f"key_no = {primary_keys.index(key)} AND slot IS NOT NULL AND own_rows = 0"
            yield _violation_struct_sql(
                table, key, "foreign_key", f"if({is_orphan}, uses_{table_no}, 0)"
            )

    referencing_table_nos = [
        table_no for table_no, table in enumerate(tables) if get_foreign_keys(table)
    ]
    referenced_key_nos = [
        primary_keys.index(key) for table in tables for key in get_foreign_keys(table)
    ]
    word_index = F.shiftright("value", _WORD_BITS)
    bucket = F.when(F.col("key_no").isin(referenced_key_nos), F.col("value")).otherwise(
        word_index
    )
    bit_mask = f"shiftleft(1L, int(value & {(1 << _WORD_BITS) - 1}))"
    key_counts_df = (
        stack(itertools.starmap(unpivot_keys, enumerate(tables)))
        .groupBy("key_no", bucket.alias("slot"))
        .agg(
            F.expr("count_if(table_no = key_no) AS own_rows"),
            F.expr(f"bit_or(if(table_no = key_no, {bit_mask}, 0L)) AS own_values"),
            *(
                F.expr(f"count_if(table_no = {table_no}) AS uses_{table_no}")
                for table_no in referencing_table_nos
            ),
        )
    )
    violation_exprs = itertools.chain.from_iterable(
        itertools.starmap(build_violation_exprs, enumerate(tables))
    )
    audit_dfs = [
        key_counts_df.selectExpr(f"inline(array({', '.join(violation_exprs)}))")
    ]
    for table in tables:
        if isinstance(table, Dimension) and table.is_versioned:
            duplicates_sql = _violation_struct_sql(
                table, ", ".join(table.natural_key), "natural_key", "count - 1"
            )
            version_counts_df = (
                table_dfs[table.name].groupBy(*table.natural_key).count()
            )
            audit_dfs.append(
                version_counts_df.selectExpr(f"inline(array({duplicates_sql}))")
            )
    return stack(audit_dfs).toDF("table_name", "column_name", "rule", "violations")


def _violation_struct_sql(
    table: Table, column_name: str, rule: str, violations_sql: str
) -> str:
    return f"struct({literals([table.name, column_name, rule])}, coalesce(sum({violations_sql}), 0))"


def count_rows(table_dfs: Tables) -> DataFrame:
    """Return each table's ``total_rows``, counted from the data."""
    return stack(
        df.selectExpr(f"{literal(name)} AS table_name", "count(*) AS total_rows")
        for name, df in table_dfs.items()
    )
