"""Compare approximate queries with exact results on tables containing edge-case rows."""

from __future__ import annotations

import math

import pytest

from milepost.functions.duckdb_sql import day
from milepost.history.queries import approx_distinct_accidents
from milepost.profiling import queries
from milepost.profiling.duckdb_sql import CELLS, COLUMN_METRICS
from tests.builders import collect_sorted_tuples
from tests.comparison import run_sql


def query_exact_rows(sql, tables_dir):
    rows = run_sql(
        f"WITH {CELLS}, {COLUMN_METRICS} {sql} ORDER BY ALL", tables_dir
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def with_approx_last_column(rows):
    return [(*row[:-1], pytest.approx(row[-1], rel=0.05, abs=2)) for row in rows]


def test_approx_distinct_counts_are_within_tolerance(spark, awkward_tables):
    sql = (
        "SELECT dataset_name, column_name, non_null_count, distinct_count FROM figures"
    )
    actual = collect_sorted_tuples(
        queries.approx_distinct_profile(spark, awkward_tables)
    )
    assert actual == with_approx_last_column(query_exact_rows(sql, awkward_tables))


def test_approx_quartiles_are_within_rank_tolerance(spark, awkward_tables):
    sql = """SELECT dataset_name, column_name, list(x ORDER BY x)
        FROM parsed WHERE x IS NOT NULL GROUP BY ALL"""
    actual = collect_sorted_tuples(queries.approx_quartiles(spark, awkward_tables))
    for row, (*column_key, sorted_values) in zip(
        actual, query_exact_rows(sql, awkward_tables), strict=True
    ):
        count = len(sorted_values)
        assert (*row[:4], row[-1]) == (
            *column_key,
            count,
            sorted_values[0],
            sorted_values[-1],
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[4:7]):
            lower_rank = max(math.floor((quantile - 0.001) * count), 1)
            upper_rank = min(math.ceil((quantile + 0.001) * count) + 1, count)
            assert (
                sorted_values[lower_rank - 1]
                <= estimate
                <= sorted_values[upper_rank - 1]
            )


def test_approx_frequent_victim_values_are_within_tolerance(spark, awkward_tables):
    sql = """SELECT column_name, coalesce(value, '<<NULL>>'), count(*)
        FROM cells WHERE dataset_name = 'vitimas' GROUP BY ALL"""
    exact_counts = {
        (name, value): count
        for name, value, count in query_exact_rows(sql, awkward_tables)
    }
    ((row_count,),) = query_exact_rows("SELECT count(*) FROM vitimas", awkward_tables)
    actual = collect_sorted_tuples(
        queries.approx_frequent_values(spark, awkward_tables)
    )
    assert {row[:2] for row in actual} >= {
        key for key, n in exact_counts.items() if n >= row_count / 100
    }
    for name, value, estimate, total_rows in actual:
        assert exact_counts[name, value] >= row_count / 200
        assert (estimate, total_rows) == (
            pytest.approx(exact_counts[name, value], abs=row_count / 200),
            row_count,
        )


def test_approx_cumulative_accidents_per_delivery_are_within_tolerance(
    spark, awkward_tables
):
    sql = f"""SELECT DISTINCT reference_date, ano, count(*) OVER w, count(DISTINCT n) OVER w
        FROM (SELECT *, num_acidente AS n, year({day("data_acidente")}) AS ano FROM acidentes)
        WHERE n IS NOT NULL WINDOW w AS (PARTITION BY ano ORDER BY reference_date)"""
    actual = collect_sorted_tuples(approx_distinct_accidents(spark, awkward_tables))
    assert actual == with_approx_last_column(query_exact_rows(sql, awkward_tables))
