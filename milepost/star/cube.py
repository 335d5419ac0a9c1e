"""Aggregate fact measures by dimension attributes, the query pattern behind all reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.domains import Sources
from milepost.functions.numbers import total
from milepost.operators.joins import skew_safe_join, with_size_stats
from milepost.star.dimensions import distinct_members
from milepost.star.facts import Tables, prepare_fact_inputs
from milepost.star.schema import Dimension, Fact


class Cube(Protocol):
    def totals(
        self, fact: Fact, group_by: Sequence[str], **measures: Column
    ) -> DataFrame:
        """Sum integer expressions over the fact's rows, grouped by dimension attributes.

        All fact rows are included. Unresolved keys yield null attributes, nulls form their own
        group, and an empty sum is 0.
        """


@dataclass(frozen=True)
class GoldCube:
    """Computes totals from published tables, joining only the requested dimensions."""

    tables: Tables

    def totals(
        self, fact: Fact, group_by: Sequence[str], **measures: Column
    ) -> DataFrame:
        df = self.tables[fact.name]
        for dimension in fact.dimensions:
            if requested := _requested_attributes(dimension, group_by):
                dimension_df = self.tables[dimension.name].select(
                    dimension.key, *requested
                )
                df = skew_safe_join(
                    df, dimension_df, [dimension.key], keys_from=self.tables[fact.name]
                )
        return _aggregate_measures(df, group_by, measures, F.lit(1))


@dataclass(frozen=True)
class SilverCube:
    """Computes totals directly from ``sources``, matching those of a fresh gold build.

    Totals don't depend on surrogate key values, so sorting and key assignment are skipped. A row
    that matches several versions of a member is weighted instead of duplicated.
    """

    sources: Sources

    def totals(
        self, fact: Fact, group_by: Sequence[str], **measures: Column
    ) -> DataFrame:
        df = prepare_fact_inputs(fact, self.sources).withColumns(measures)
        natural_keys = [
            name for dimension in fact.dimensions for name in dimension.natural_key
        ]
        df = df.select("row_id", *natural_keys, *measures)
        weight = F.lit(1)
        for dimension in sorted(
            fact.dimensions, key=lambda dimension: dimension.is_versioned
        ):
            natural_key, requested = dimension.natural_key, _requested_attributes(
                dimension, group_by
            )
            if dimension.is_versioned or (
                requested and not _always_resolves(fact, dimension)
            ):
                df = self._with_members(df, dimension, requested)
                weight = weight * F.coalesce(f"_{dimension.name}_versions", F.lit(1))
            else:
                df = df.select(
                    "*", *(f.value() for f in dimension.derived if f.name in requested)
                )
            df = df.drop(*(name for name in natural_key if name not in requested))
        return _aggregate_measures(
            df, group_by, {name: F.col(name) for name in measures}, weight
        )

    def _with_members(
        self, df: DataFrame, dimension: Dimension, requested: list[str]
    ) -> DataFrame:
        key_aliases = {name: f"_{name}_key" for name in dimension.natural_key}
        version_counts_df = (
            distinct_members(dimension, self.sources[dimension.domain])
            .select("*", *(field.value() for field in dimension.derived))
            .groupBy(
                *(F.col(name).alias(alias) for name, alias in key_aliases.items()),
                *requested,
            )
            .agg(F.count("*").alias(f"_{dimension.name}_versions"))
        )
        joined_df = skew_safe_join(
            df.withColumnsRenamed(key_aliases),
            with_size_stats(version_counts_df),
            list(key_aliases.values()),
        )
        return joined_df.drop(*key_aliases.values())


def _requested_attributes(dimension: Dimension, group_by: Sequence[str]) -> list[str]:
    return [name for name in group_by if name in dimension.columns[1:]]


def _always_resolves(fact: Fact, dimension: Dimension) -> bool:
    """Return whether the join keys come from the dimension's own domain, guaranteeing a match."""
    is_inherited = fact.parent is not None and dimension in fact.parent.dimensions
    return dimension.domain == (fact.parent.domain if is_inherited else fact.domain)


def _aggregate_measures(
    df: DataFrame, group_by: Sequence[str], measures: dict[str, Column], weight: Column
) -> DataFrame:
    sums = (
        total(value.cast("bigint") * weight).alias(name)
        for name, value in measures.items()
    )
    return df.groupBy(*group_by).agg(*sums)
