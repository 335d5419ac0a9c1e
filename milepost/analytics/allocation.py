"""Allocate victims of unknown age or gender using expectation-maximization per locality."""

from __future__ import annotations

import itertools
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.domains import cast_column
from milepost.functions.sqltext import literals

AGE_BANDS = ("0-17", "18-24", "25-34", "35-44", "45-54", "55-64", "65+")
GENDERS = ("FEMININO", "MASCULINO")

_CELLS = list(itertools.product(AGE_BANDS, GENDERS))

# All (age band, gender) combinations a victim row can report; None means unknown.
_REPORTED_GROUPS = list(itertools.product((None, *AGE_BANDS), (None, *GENDERS)))
_INCOMPLETE_GROUPS = [answer for answer in _REPORTED_GROUPS if None in answer]


def allocate_unknown_victims(victims: DataFrame, iterations: int = 20) -> DataFrame:
    """Return known and estimated victim counts per locality, age band and gender.

    All cells start at 1. Each iteration distributes every reported group's count across its
    matching cells, in proportion to their previous estimates. A single aggregation reduces each
    locality to one row of group counts, so the iterations run within that row without a shuffle.
    """
    band_index = (
        f"coalesce(array_position(array({literals(AGE_BANDS)}), faixa_idade), 0)"
    )
    gender_index = f"coalesce(array_position(array({literals(GENDERS)}), genero), 0)"
    encoded_df = victims.select(
        "chv_localidade",
        F.expr(f"{band_index} * {len(GENDERS) + 1} + {gender_index} AS answer"),
        cast_column("qtde_envolvidos").alias("weight"),
    ).filter("chv_localidade IS NOT NULL AND weight > 0")
    counts_sql = _array_sql(
        f"sum(if(answer = {i}, weight, 0))" for i in range(len(_REPORTED_GROUPS))
    )
    counts_df = encoded_df.groupBy("chv_localidade").agg(
        F.expr(counts_sql).alias("people")
    )

    ratios_sql = _array_sql(map(_allocation_ratio_sql, _INCOMPLETE_GROUPS))
    initial_sql = f"array_repeat(1D, {len(_CELLS)})"
    update_sql = f"transform(array({ratios_sql}), rates -> {_array_sql(map(_next_estimate_sql, _CELLS))})[0]"
    estimates_sql = f"aggregate(array_repeat(0, {iterations}), {initial_sql}, (cells, ignored) -> {update_sql})"
    cell_structs = (
        f"struct({literals(c)}, {_people_count_sql(c)}, estimates[{i}])"
        for i, c in enumerate(_CELLS)
    )
    return counts_df.withColumn("estimates", F.expr(estimates_sql)).selectExpr(
        "chv_localidade",
        f"inline({_array_sql(cell_structs)}) AS (faixa_idade, genero, known_people, estimated_people)",
    )


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _people_count_sql(answer: tuple) -> str:
    return f"people[{_REPORTED_GROUPS.index(answer)}]"


def _allocation_ratio_sql(answer: tuple) -> str:
    """Build SQL that divides a reported group's count by the sum of its matching cells.

    The denominator can only be 0 when the count is 0.
    """
    matching_cells = (
        f"cells[{i}]"
        for i, cell in enumerate(_CELLS)
        if all(
            reported in (None, actual)
            for reported, actual in zip(answer, cell, strict=True)
        )
    )
    return f"if({_people_count_sql(answer)} = 0, 0D, {_people_count_sql(answer)} / ({' + '.join(matching_cells)}))"


def _next_estimate_sql(cell: tuple) -> str:
    band, gender = cell
    matching_groups = [(band, None), (None, gender), (None, None)]
    ratio_sum = " + ".join(
        f"rates[{_INCOMPLETE_GROUPS.index(answer)}]" for answer in matching_groups
    )
    return f"{_people_count_sql(cell)} + cells[{_CELLS.index(cell)}] * ({ratio_sum})"
