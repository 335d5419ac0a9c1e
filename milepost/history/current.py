"""Current state of accidents, localities, victims and vehicles, deduplicated across deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.domains import cast_column
from milepost.functions.numbers import total
from milepost.operators.dedup import last_per_key
from milepost.operators.frames import alias_columns


def current_accidents(accidents: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``row_id`` and ``columns`` from the latest row for each accident number."""
    return _get_latest_rows(accidents, "num_acidente", columns)


def get_current_localities(localities: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` from the latest row for each locality key."""
    return _get_latest_rows(localities, "chv_localidade", columns).drop("row_id")


def _get_latest_rows(
    df: DataFrame, key: str, columns: tuple[Column | str, ...]
) -> DataFrame:
    keyed = df.filter(F.col(key).isNotNull()).select(key, "row_id", *columns)
    return last_per_key(keyed, [key], "row_id")


def aggregate_latest_delivery(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate each accident's victim or vehicle rows from the latest delivery that has any.

    Aggregating every delivery and keeping the latest result avoids a join back to the input.
    """
    keyed = df.filter(F.col("num_acidente").isNotNull())
    per_delivery = keyed.groupBy("num_acidente", "reference_date").agg(
        *alias_columns(aggregates)
    )
    return last_per_key(per_delivery, ["num_acidente"], "reference_date").drop(
        "reference_date"
    )


def victim_totals(victims: DataFrame) -> DataFrame:
    """Return ``people`` and ``deaths`` totals from each accident's current victim rows."""
    return aggregate_latest_delivery(
        victims,
        people=total(cast_column("qtde_envolvidos")),
        deaths=total(cast_column("qtde_obitos")),
    )


def compute_vehicle_totals(vehicles: DataFrame) -> DataFrame:
    """Return each accident's current ``vehicles`` total and sorted distinct vehicle ``types``."""
    return aggregate_latest_delivery(
        vehicles,
        vehicles=total(cast_column("qtde_veiculos")),
        types=F.sort_array(F.collect_set(cast_column("tipo_veiculo"))),
    )
