"""Reports on the latest version of each accident, joined to its victims and vehicles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.domains import (
    ACCIDENTS,
    LOCALITIES,
    VEHICLES,
    VICTIMS,
    Sources,
    cast_column,
)
from milepost.functions.text import holds, normalize_flag
from milepost.history.current import (
    current_accidents,
    get_current_localities,
    aggregate_latest_delivery,
    compute_vehicle_totals,
    victim_totals,
)
from milepost.operators.joins import skew_safe_join, with_size_stats


def _is_fatal() -> Column:
    return holds(cast_column("qtde_obitos") > 0).alias("fatal")


def _fatality_counts() -> list[Column]:
    return [
        F.count("*").alias("accidents"),
        F.count_if("fatal").alias("fatal_accidents"),
    ]


def _with_fatal_share(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "fatal_share", F.col("fatal_accidents") / F.col("accidents")
    )


def build_wide_table(sources: Sources) -> DataFrame:
    """Return one row per accident with its date, locality, people, deaths and vehicles."""
    accident_date = cast_column("data_acidente").alias("data")
    accidents = (
        current_accidents(sources[ACCIDENTS.name], accident_date, "chv_localidade")
        .join(victim_totals(sources[VICTIMS.name]), "num_acidente", "left")
        .join(compute_vehicle_totals(sources[VEHICLES.name]), "num_acidente", "left")
    )
    localities = with_size_stats(
        get_current_localities(sources[LOCALITIES.name], "uf", "municipio")
    )
    return skew_safe_join(
        accidents, localities, ["chv_localidade"], keys_from=sources[ACCIDENTS.name]
    ).select(
        "num_acidente",
        "data",
        "uf",
        "municipio",
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("people", "deaths", "vehicles")
        ),
        F.concat_ws("|", "types").alias("vehicle_types"),
    )


def fatality_by_alcohol(accidents: DataFrame, victims: DataFrame) -> DataFrame:
    """Compute the share of fatal accidents by time of day and suspected driver alcohol use.

    An accident is ``suspected`` if any driver's alcohol flag is true, ``not_suspected`` if every
    driver's flag is explicitly false, and ``unknown`` otherwise.
    """
    victim_flags = victims.select(
        "num_acidente",
        "reference_date",
        normalize_flag("ind_motorista").alias("at_wheel"),
        normalize_flag("susp_alcool").alias("drinking"),
    )
    driver_flags = aggregate_latest_delivery(
        victim_flags,
        suspected=F.expr("bool_or(if(at_wheel = 'True', drinking <=> 'True', NULL))"),
        cleared=F.expr("bool_and(if(at_wheel = 'True', drinking <=> 'False', NULL))"),
    )
    alcohol_status = (
        F.when(F.col("suspected"), "suspected")
        .when(F.col("cleared"), "not_suspected")
        .otherwise("unknown")
    )
    return _with_fatal_share(
        current_accidents(accidents, "fase_dia", _is_fatal())
        .join(driver_flags, "num_acidente", "left")
        .groupBy("fase_dia", alcohol_status.alias("alcohol"))
        .agg(*_fatality_counts())
    )


def count_vehicle_type_pairs(accidents: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count total and fatal accidents for each pair of co-occurring vehicle types.

    Accidents are pre-aggregated by distinct set of types, so pairs are generated once per set
    rather than per accident or vehicle. Repartitioning spreads a large set's pairs across tasks.
    """
    multi_type_accidents = compute_vehicle_totals(vehicles).filter(F.size("types") > 1)
    type_set_counts = (
        current_accidents(accidents, _is_fatal())
        .join(multi_type_accidents, "num_acidente")
        .groupBy("types")
        .agg(*_fatality_counts())
    )
    return _with_fatal_share(
        type_set_counts.selectExpr("*", "posexplode(types) AS (place, type_a)")
        .repartition("types", "place")
        .selectExpr("*", "explode(slice(types, place + 2, size(types))) AS type_b")
        .groupBy("type_a", "type_b")
        .agg(*(F.sum(name).alias(name) for name in ("accidents", "fatal_accidents")))
    )
