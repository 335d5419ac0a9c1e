from __future__ import annotations

import pytest

from milepost.cli import STAR_REPORTS
from milepost.runtime.scratch import stage
from milepost.sources.deliveries import read_domains
from milepost.star.cube import GoldCube, SilverCube
from milepost.star.facts import build_star
from milepost.star.model import FACTS
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def cubes(spark, small_tables):
    sources = read_domains(spark, small_tables)
    tables = {name: stage(df) for name, df in build_star(FACTS, sources).items()}
    return GoldCube(tables), SilverCube(sources)


@pytest.mark.parametrize("name", STAR_REPORTS)
def test_gold_and_silver_reports_match(cubes, name):
    assert_same_rows(*map(STAR_REPORTS[name], cubes))
