"""Localities as a slowly changing dimension (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.domains import LOCALITY_COUNTS, cast_columns, cast_column
from milepost.functions.dates import month_index
from milepost.operators.dedup import last_per_key
from milepost.operators.joins import join_as_of

_TRACKED_TEXT_COLUMNS = ("regiao", "uf", "municipio")


def build_locality_versions(localities: DataFrame) -> DataFrame:
    """Build locality versions, each valid from its delivery until the delivery that changed it.

    Rows are first deduplicated by locality and delivery, which bounds the window partition size.
    """
    key = "chv_localidade"
    tracked_columns = [*_TRACKED_TEXT_COLUMNS, *LOCALITY_COUNTS]
    keyed = localities.filter(F.col(key).isNotNull()).select(
        key,
        "reference_date",
        "row_id",
        *_TRACKED_TEXT_COLUMNS,
        *cast_columns(*LOCALITY_COUNTS),
    )
    snapshots = last_per_key(keyed, [key, "reference_date"], "row_id")
    window = Window.partitionBy(key).orderBy("reference_date")
    state = F.struct(*tracked_columns)
    flagged = snapshots.withColumn(
        "unchanged", state.eqNullSafe(F.lag(state).over(window))
    )
    return flagged.filter("NOT unchanged").select(
        key,
        F.row_number().over(window).alias("version_no"),
        *tracked_columns,
        F.col("reference_date").alias("valid_from"),
        F.lead("reference_date").over(window).alias("valid_to"),
    )


def join_locality_as_of(accidents: DataFrame, localities: DataFrame) -> DataFrame:
    """Join each accident row to its latest locality record as of the accident's month."""
    key = "chv_localidade"
    snapshots = (
        localities.select(
            key,
            F.col("row_id").alias("locality_row_id"),
            cast_column("ano_referencia").alias("ano_ref"),
            cast_column("mes_referencia").alias("mes_ref"),
            *cast_columns("qtde_habitantes", "frota_total"),
        )
        .filter(F.col(key).isNotNull())
        .withColumn(
            "month",
            F.expr("if(mes_ref BETWEEN 1 AND 12, ano_ref * 12L + mes_ref - 1, NULL)"),
        )
    )
    versions = last_per_key(snapshots, [key, "month"], "locality_row_id")
    accident_months = accidents.select(
        "row_id", key, *cast_columns("data_acidente")
    ).select("row_id", key, month_index("data_acidente").cast("bigint").alias("month"))
    return join_as_of(accident_months, versions, [key], "month").drop(key, "month")
