"""Reports over the star schema.

Gold fact rows are counted without deduplication: a redelivered accident is counted again, and a
locality with two versions has its accidents counted twice. See ``milepost.reports.accidents`` for
reports that count each accident once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.numbers import ratio, total
from milepost.operators.frames import stack
from milepost.runtime.scratch import stage_with_metrics
from milepost.star.cube import Cube
from milepost.star.model import ACCIDENT_FACT, VEHICLE_FACT, VICTIM_FACT

DAY_PHASES = ("MADRUGADA", "MANHA", "TARDE", "NOITE")


def by_month_and_region(cube: Cube) -> DataFrame:
    """Aggregate accidents, fatal accidents, people involved and deaths by month and region."""
    return cube.totals(
        ACCIDENT_FACT,
        ["mes_ano", "regiao"],
        fact_rows=F.lit(1),
        accidents=F.col("qtde_acidente"),
        fatal_accidents=F.col("qtde_acid_com_obitos"),
        people=F.col("qtde_envolvidos"),
        deaths=F.col("qtde_obitos"),
    )


def lethality_by_road(cube: Cube) -> DataFrame:
    """Compute deaths per 100 accidents by time of day, speed limit and carriageway type.

    ``relative_risk`` is each group's rate divided by the overall rate.
    """
    totals = cube.totals(
        ACCIDENT_FACT,
        ["fase_dia", "lim_velocidade", "tp_pista"],
        accidents=F.col("qtde_acidente"),
        deaths=F.col("qtde_obitos"),
    )
    staged_df, metrics = stage_with_metrics(
        totals, rate=ratio(total("deaths") * 100.0, total("accidents"))
    )
    rate = ratio(F.col("deaths") * 100.0, F.col("accidents"))
    relative_risk = ratio(rate, F.lit(metrics["rate"]).cast("double"))
    return staged_df.withColumns(
        {"deaths_per_100": rate, "relative_risk": relative_risk}
    )


def victim_outcomes(cube: Cube) -> DataFrame:
    """Aggregate victim facts by age band, gender and role, with all subtotals.

    ``rolled_up`` is the ``grouping_id`` bitmask: 4 for age band, 2 for gender and 1 for role.
    """
    group_cols = ["faixa_idade", "genero", "tp_envolvido"]
    measures = {
        "fact_rows": F.lit(1),
        "death_rows": F.col("flag_obito"),
        "injury_rows": F.col("flag_ferido"),
    }
    subtotals = (
        cube.totals(VICTIM_FACT, group_cols, **measures)
        .cube(*group_cols)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(total(m).alias(m) for m in measures),
        )
    )
    return subtotals.select("rolled_up", *group_cols, *measures)


def vehicle_mix(cube: Cube) -> DataFrame:
    """Compute each vehicle type's share of vehicles involved in accidents by year and state."""
    vehicle_count = F.col("qtde_veiculos")
    group_cols = ["ano", "uf", "tipo_veiculo"]
    is_foreign = F.col("ind_veic_estrangeiro") == "SIM"
    type_totals = (
        cube.totals(
            VEHICLE_FACT, [*group_cols, "ind_veic_estrangeiro"], vehicles=vehicle_count
        )
        .groupBy(*group_cols)
        .agg(
            total("vehicles").alias("vehicles"),
            total(F.when(is_foreign, F.col("vehicles"))).alias("foreign_vehicles"),
        )
    )
    state_total = F.sum("vehicles").over(Window.partitionBy("ano", "uf"))
    return type_totals.withColumn(
        "vehicle_share", ratio(F.col("vehicles"), state_total)
    )


def weekday_by_phase(cube: Cube) -> DataFrame:
    """Count accidents by year and day of week, pivoted on time of day."""
    group_cols = ["ano", "dia_semana"]
    phase = F.col("fase_dia")
    accidents = F.col("accidents")
    totals = cube.totals(
        ACCIDENT_FACT, [*group_cols, "fase_dia"], accidents=F.col("qtde_acidente")
    )
    return totals.groupBy(*group_cols).agg(
        *(
            total(F.when(phase == name, accidents)).alias(name.lower())
            for name in DAY_PHASES
        ),
        total(F.when(phase.isin(*DAY_PHASES), 0).otherwise(accidents)).alias(
            "other_phase"
        ),
        total(accidents).alias("accidents"),
    )


def drill_across(cube: Cube) -> DataFrame:
    """Aggregate each of the three fact tables by month and state, then combine the results."""
    group_cols = ["mes_ano", "uf"]
    totals = stack(
        [
            cube.totals(
                ACCIDENT_FACT,
                group_cols,
                accidents=F.col("qtde_acidente"),
                deaths=F.col("qtde_obitos"),
            ),
            cube.totals(
                VICTIM_FACT,
                group_cols,
                victim_rows=F.lit(1),
                victim_death_rows=F.col("flag_obito"),
            ),
            cube.totals(VEHICLE_FACT, group_cols, vehicles=F.col("qtde_veiculos")),
        ]
    )
    measures = [name for name in totals.columns if name not in group_cols]
    return totals.groupBy(*group_cols).agg(
        *(total(name).alias(name) for name in measures)
    )
