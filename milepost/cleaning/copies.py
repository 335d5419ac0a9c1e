"""Remove duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.domains import Domain, cast_column
from milepost.functions.text import null_if_empty
from milepost.operators.dedup import first_per_key
from milepost.operators.frames import alias_columns


def cast_and_deduplicate(df: DataFrame, domain: Domain) -> DataFrame:
    """Cast the data columns and keep the first row per duplicate group, with a ``copies`` count.

    Casting happens first so that ``1`` and ``1.0`` compare equal. The accident number stays a
    string because it is the join key to the accidents table.
    """
    cast_exprs = {
        name: null_if_empty(name) if name == "num_acidente" else cast_column(name)
        for name in domain.columns
    }
    typed_df = df.select("row_id", "source_relative_path", *alias_columns(cast_exprs))
    deduplicated_df = first_per_key(
        typed_df, domain.columns, "row_id", F.count("*").alias("copies")
    )
    return deduplicated_df.select(*typed_df.columns, "copies")
