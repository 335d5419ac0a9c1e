"""Schema inference for string-typed tables, intended for data exploration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.numbers import as_number, as_plain_integer
from milepost.operators.frames import rename_by_position
from milepost.operators.packed import PackedDatasets, pack_datasets
from milepost.profiling.values import (
    COLUMN_KEY,
    Datasets,
    ValueCounts,
    count_rows_where,
)
from milepost.sources.landing import LandedFiles

# String parser for each candidate type, ordered from narrowest to widest.
_PARSERS_BY_TYPE = {"bigint": as_plain_integer, "double": as_number, "string": F.col}


def infer_types(packed: PackedDatasets) -> dict[str, dict[str, str]]:
    """Infer the narrowest type (``bigint``, ``double`` or ``string``) per dataset and column.

    All values are checked, so one unparseable value makes a column ``string``. Dates remain
    strings, and a column without values is ``double``.
    """
    narrowest_index = F.coalesce(
        *(
            F.when(parse("value").isNotNull(), i)
            for i, parse in enumerate(_PARSERS_BY_TYPE.values())
        )
    )
    type_indexes = ValueCounts.of(packed, missing=(), counted=False).per_column(
        width=F.max(narrowest_index)
    )
    types: dict[str, dict[str, str]] = {dataset: {} for dataset in packed.schemas}
    for dataset, column, type_index in type_indexes.collect():
        types[dataset][column] = (
            "double" if type_index is None else list(_PARSERS_BY_TYPE)[type_index]
        )
    return types


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the types returned by ``infer_types``."""
    typed_columns = (
        _PARSERS_BY_TYPE[types[name]](f"_{i}").alias(name)
        for i, name in enumerate(df.columns)
    )
    return rename_by_position(df).select(*typed_columns)


def read_typed_domains(landed: LandedFiles) -> dict[str, DataFrame]:
    """Read each landed domain as a DataFrame with inferred types."""
    types_by_domain = infer_types(landed.packed())
    return {
        domain: cast_columns(landed.table(domain), types)
        for domain, types in types_by_domain.items()
    }


def describe_types(spark: SparkSession, datasets: Datasets) -> DataFrame:
    """Return each typed column's data type, non-null and distinct counts, and numeric min/max."""
    if not datasets:
        return describe_types(spark, {"": spark.range(0)}).filter("false")
    value_counts = ValueCounts.of(pack_datasets(datasets), missing=())
    metrics = value_counts.per_column(
        non_null_count=count_rows_where(F.col("value").isNotNull()),
        distinct_count=F.count("value"),
        lowest=F.min(as_number("value")),
        highest=F.max(as_number("value")),
    )
    return metrics.join(value_counts.columns, COLUMN_KEY).selectExpr(
        *COLUMN_KEY,
        "storage_type AS data_type",
        "non_null_count",
        "distinct_count",
        "if(storage_type = 'string', NULL, lowest) AS min_value",
        "if(storage_type = 'string', NULL, highest) AS max_value",
    )
