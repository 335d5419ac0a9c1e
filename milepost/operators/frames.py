"""Helpers to union, project and create DataFrames."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.functions.sqltext import column


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping`` (old name to new), in mapping order."""
    return df.select(*(column(old).alias(new) for old, new in column_mapping.items()))


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``_0``, ``_1``, ..., as names differing only in case are ambiguous in Spark."""
    return df.toDF(*(f"_{index}" for index in range(len(df.columns))))


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Apply ``rename_by_position`` and cast every column to string."""
    renamed = rename_by_position(df)
    if all(dtype == "string" for _, dtype in renamed.dtypes):
        return renamed
    return renamed.selectExpr(
        *(f"string({name}) AS {name}" for name in renamed.columns)
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in columns.items()]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
