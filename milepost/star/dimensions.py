"""Build dimension tables from source rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.domains import Sources
from milepost.operators.ordering import nulls_last, number_rows
from milepost.runtime.threads import map_concurrently
from milepost.star.schema import Dimension


def distinct_members(dimension: Dimension, source_df: DataFrame) -> DataFrame:
    """Cast and deduplicate the attributes. Empty strings become null, and nulls compare equal."""
    return source_df.select(
        *(field.value() for field in dimension.attributes)
    ).distinct()


def assign_keys(
    dimension: Dimension, members_df: DataFrame, start: int = 1
) -> DataFrame:
    """Assign surrogate keys from ``start`` in attribute order and add the derived columns."""
    sort_order = nulls_last([field.name for field in dimension.attributes])
    numbered_df = number_rows(members_df, sort_order, dimension.key, start)
    overflow_error = F.raise_error(
        f"{dimension.name} has more members than its 32-bit key can number"
    )
    key = F.coalesce(F.col(dimension.key).try_cast("int"), overflow_error).alias(
        dimension.key
    )
    return numbered_df.select(
        key, *members_df.columns, *(field.value() for field in dimension.derived)
    )


def build_dimension(dimension: Dimension, source_df: DataFrame) -> DataFrame:
    return assign_keys(dimension, distinct_members(dimension, source_df))


def build_dimensions(
    dimensions: Iterable[Dimension], sources: Sources
) -> dict[str, DataFrame]:
    """Build the dimensions concurrently and return them keyed by table name."""
    spark = next(iter(sources.values())).sparkSession

    def build(dimension: Dimension) -> tuple[str, DataFrame]:
        return dimension.name, build_dimension(dimension, sources[dimension.domain])

    return dict(map_concurrently(spark, build, dimensions))
