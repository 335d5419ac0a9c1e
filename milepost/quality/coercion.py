"""Audit source values that become null in gold because of type coercion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.domains import COLUMN_TYPES, Sources, cast_column
from milepost.functions.text import null_if_missing
from milepost.operators.frames import alias_columns
from milepost.operators.packed import pack_datasets
from milepost.profiling.values import ValueCounts

# Replaces every parseable value. Empty strings count as missing, so no failed cast collides with it.
_PARSEABLE_SENTINEL = ""


def count_coercion_losses(sources: Sources) -> DataFrame:
    """Count the values that fail to cast in each typed column and report the most frequent one.

    Parseable values are counted as one group, so only unparseable strings are shuffled.
    """

    def mask_parseable_values(df: DataFrame) -> DataFrame:
        masked_columns = {
            name: F.when(cast_column(name).isNotNull(), _PARSEABLE_SENTINEL).otherwise(
                null_if_missing(name)
            )
            for name in df.columns
            if name in COLUMN_TYPES
        }
        return df.select(*alias_columns(masked_columns))

    packed = pack_datasets(
        {domain: mask_parseable_values(df) for domain, df in sources.items()}
    )
    is_unparseable = f"value != '{_PARSEABLE_SENTINEL}'"
    report_df = ValueCounts.of(packed, missing=()).per_column(
        present_count=F.expr("sum(if(value IS NULL, 0, frequency))"),
        lost_count=F.expr(f"sum(if({is_unparseable}, frequency, 0))"),
        lost_distinct=F.expr(f"count_if({is_unparseable})"),
        top_lost_value=F.expr(
            f"min_by(value, (-frequency, value)) FILTER (WHERE {is_unparseable})"
        ),
    )
    return report_df.withColumnRenamed("dataset_name", "table_name")
