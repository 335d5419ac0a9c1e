from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def without_python(monkeypatch) -> Iterator[None]:
    """Fail if any staged DataFrame runs Python on executors or uses a cross or nested loop join."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    yield
    assert plans and not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans)
    )
