"""Pack tables with different schemas into one table of arrays to process them in a single plan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from milepost.operators.frames import cast_to_strings, stack


@dataclass(frozen=True)
class PackedDatasets:
    """Several datasets in one DataFrame, with each one's (name, type) pairs in ``schemas``.

    ``rows`` has the columns ``dataset_no``, the dataset's zero-based index in ``schemas``, and
    ``cells``, the row's values as strings in that dataset's column order.
    """

    schemas: Mapping[str, Sequence[tuple[str, str]]]
    rows: DataFrame


def pack_datasets(datasets: Mapping[str, DataFrame]) -> PackedDatasets:
    packed_df = stack(
        cast_to_strings(df).selectExpr(f"{index} AS dataset_no", "array(*) AS cells")
        for index, df in enumerate(datasets.values())
    )
    return PackedDatasets({name: df.dtypes for name, df in datasets.items()}, packed_df)
