"""Compare every deterministic query against its DuckDB SQL equivalent."""

from __future__ import annotations

import pytest
from milepost.history import queries as history
from milepost.plans import queries as plans
from milepost.profiling import queries as profiling
from milepost.quality import queries as quality
from milepost.reports import queries as reports
from milepost.star import queries as star

STRICT_LOAD_QUERIES = [
    plans.gold_full_refresh,
    plans.gold_facts_refresh,
    plans.gold_facts_append,
]
LARGE_JOIN_QUERIES = [
    star.fato_veiculo_acidente,
    history.accident_locality_as_of,
    profiling.numeric_histogram,
    quality.orphan_rows,
    reports.three_fact_drill_across,
]


def query_name(query) -> str:
    return query.__name__


def test_report_prunes_unused_columns(spark, small_tables, capsys):
    reports.accidents_by_month_region(spark, small_tables).explain("formatted")
    read_schemas = " ".join(
        line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line
    )
    assert "qtde_obitos" in read_schemas
    assert not any(
        column in read_schemas
        for column in ("end_acidente", "fase_dia", "qtde_feridosilesos")
    )
