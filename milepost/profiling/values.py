"""Wide-format and long-format aggregation for profiling tables with any schema.

Metrics that don't need distinct values are aggregated directly on each table. The rest use a single
long-format table of value counts, because a distinct count per column would expand each row once
per column, and a job per column would rescan the input each time. In long format, all columns of
all datasets share one scan and one shuffle, each task pre-aggregates its own values, and a column's
values are distributed across all tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.numbers import as_number, may_be_number
from milepost.functions.sqltext import literals, literal_at_index
from milepost.functions.text import MISSING_TOKENS, null_if_missing, null_if_token
from milepost.operators.frames import (
    cast_to_strings,
    alias_columns,
    create_local_dataframe,
    stack,
)
from milepost.operators.packed import PackedDatasets
from milepost.runtime.scratch import stage

# The tables to profile, keyed by name. All columns are profiled as strings.
Datasets = Mapping[str, DataFrame]

COLUMN_KEY = ["dataset_name", "column_name"]


def aggregate_columns(
    datasets: Datasets,
    transform: Callable[[str], Column] = null_if_missing,
    **aggregates: str,
) -> DataFrame:
    """Apply SQL aggregate templates to every column, returning one row per column.

    ``{0}`` in a template refers to the column after ``transform`` is applied. Only one row of
    partial aggregates per task is shuffled.
    """

    def aggregate_dataset(dataset: str, df: DataFrame) -> DataFrame:
        strings_df = cast_to_strings(df)
        metric_structs = ", ".join(
            f"struct({literals([dataset, name])}, {', '.join(aggregates.values()).format(alias)})"
            for name, alias in zip(df.columns, strings_df.columns, strict=True)
        )
        values_df = strings_df.select(
            *(transform(alias).alias(alias) for alias in strings_df.columns)
        )
        output_names = ", ".join([*COLUMN_KEY, *aggregates])
        return values_df.selectExpr(
            f"inline(array({metric_structs})) AS ({output_names})"
        )

    return stack(aggregate_dataset(dataset, df) for dataset, df in datasets.items())


@dataclass(frozen=True)
class ValueCounts:
    """Long-format value counts: ``rows`` holds each ``value``, its ``frequency`` and its ``slot``.

    A slot is the column's index across all datasets, which is cheaper to group by than the dataset
    and column names. Null and each ``missing`` token stay in separate rows, all with a null value.
    """

    packed: PackedDatasets
    rows: DataFrame
    missing: Sequence[str]

    @classmethod
    def of(
        cls,
        packed: PackedDatasets,
        missing: Sequence[str] = MISSING_TOKENS,
        counted: bool = True,
        of_row: Column | None = None,
    ) -> ValueCounts:
        """Build one row per distinct value, or one per cell with no shuffle if ``counted`` is false.

        ``of_row`` is an optional row-level string expression that is counted in the same pass,
        under slot ``-1 - dataset_no``.
        """
        slot_offsets = itertools.accumulate(
            map(len, packed.schemas.values()), initial=0
        )
        offset_sql = (
            f"get(array({', '.join(map(str, slot_offsets))}), dataset_no) AS first"
        )
        # Arrays are never empty. Use posexplode_outer so Catalyst doesn't recompute each to check.
        values = F.col("cells") if of_row is None else F.array_prepend("cells", of_row)
        exploded_df = packed.rows.select(
            "dataset_no",
            F.expr(offset_sql),
            F.posexplode_outer(values).alias("no", "value"),
        )
        slot_sql = (
            "first + no"
            if of_row is None
            else "if(no = 0, -1 - dataset_no, first + no - 1)"
        )
        cells_df = exploded_df.selectExpr(f"{slot_sql} AS slot", "value", "1L AS count")
        counts_df = cells_df.groupBy("slot", "value").count() if counted else cells_df
        normalized_df = counts_df.select(
            "slot", null_if_token("value", missing), "count"
        )
        return cls(packed, normalized_df.toDF("slot", "value", "frequency"), missing)

    @cached_property
    def columns(self) -> DataFrame:
        """Metadata per slot: dataset and column names, ``column_no`` in the dataset and ``storage_type``."""
        schema = "dataset_name string, column_name string, column_no int, storage_type string"
        metadata_rows = ((slot, *column) for slot, column in enumerate(self._columns))
        return create_local_dataframe(
            self.rows.sparkSession, metadata_rows, f"slot int, {schema}"
        ).coalesce(1)

    def staged(self) -> ValueCounts:
        """Materialize the counts so that multiple summaries can reuse them."""
        return replace(self, rows=stage(self.rows))

    def numbers(self) -> DataFrame:
        """Return the numeric values, parsed into ``number``, with their slot and frequency."""
        # Catalyst would push a plain filter below the aggregation and parse every duplicate value.
        number = F.explode(F.array(as_number("value"))).alias("number")
        candidates_df = self.rows.filter(may_be_number("value"))
        return candidates_df.select("slot", number, "frequency").filter(
            "number IS NOT NULL"
        )

    def per_column(self, **aggregates: Column) -> DataFrame:
        """Aggregate each column's values. A null placeholder with frequency 0 retains empty columns."""
        placeholder_df = self.columns.selectExpr(
            "slot", "string(NULL) AS value", "0L AS frequency"
        )
        padded_df = self.rows.unionByName(placeholder_df, allowMissingColumns=True)
        return self.with_names(
            padded_df.groupBy("slot").agg(*alias_columns(aggregates))
        )

    def with_names(self, df: DataFrame) -> DataFrame:
        """Replace ``slot`` with leading dataset name and column name columns."""
        name_exprs = (
            f"{literal_at_index([column[index] for column in self._columns], 'slot')} AS {key}"
            for index, key in enumerate(COLUMN_KEY)
        )
        return df.selectExpr(*name_exprs, "* EXCEPT (slot)")

    @property
    def _columns(self) -> list[tuple[str, str, int, str]]:
        return [
            (dataset, name, column_no, storage_type)
            for dataset, schema in self.packed.schemas.items()
            for column_no, (name, storage_type) in enumerate(schema, start=1)
        ]


def count_rows_where(condition: Column) -> Column:
    """Count source rows by summing the frequencies of the values that match ``condition``."""
    return F.sum(F.when(condition, F.col("frequency")).otherwise(0))
