"""Reports by locality, state and region, using the latest version of each accident and locality."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.domains import cast_columns
from milepost.functions.dates import month_index
from milepost.functions.numbers import total
from milepost.history.current import current_accidents, get_current_localities
from milepost.operators.joins import join_null_safe
from milepost.operators.ordering import top_n_per_group


def _count_accidents_and_deaths(
    accidents: DataFrame, period_col: str, to_period: Callable[[str], Column]
) -> DataFrame:
    """Pre-aggregate dated accidents and their deaths by locality and period to avoid join skew."""
    current_df = current_accidents(
        accidents, "chv_localidade", *cast_columns("data_acidente", "qtde_obitos")
    )
    return (
        current_df.filter(F.col("data_acidente").isNotNull())
        .groupBy("chv_localidade", to_period("data_acidente").alias(period_col))
        .agg(F.count("*").alias("accidents"), total("qtde_obitos").alias("deaths"))
    )


def _rollup_by_area(df: DataFrame, group_cols: list[str], **measures: str) -> DataFrame:
    """Sum ``measures`` by ``group_cols`` at the state, region and country levels."""
    grouping_sets = [[*group_cols, "regiao", "uf"], [*group_cols, "regiao"], group_cols]
    level = F.expr(
        "elt(1 + grouping(uf) + grouping(regiao), 'state', 'region', 'country')"
    )
    return df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level.alias("area_level"),
        *(F.sum(source).alias(name) for name, source in measures.items()),
    )


def compute_death_rates(accidents: DataFrame, localities: DataFrame) -> DataFrame:
    """Compute yearly deaths per 100,000 inhabitants and per 10,000 vehicles.

    Only localities with a positive population and fleet size are included.
    """
    valid_localities = get_current_localities(
        localities, "regiao", "uf", *cast_columns("qtde_habitantes", "frota_total")
    ).filter("qtde_habitantes > 0 AND frota_total > 0")
    locality_totals = _count_accidents_and_deaths(accidents, "ano", F.year).join(
        valid_localities, "chv_localidade"
    )
    area_totals = _rollup_by_area(
        locality_totals, ["ano"], accidents="accidents", deaths="deaths"
    )
    denominators = _rollup_by_area(
        valid_localities, [], inhabitants="qtde_habitantes", fleet="frota_total"
    )
    join_keys = ["area_level", "regiao", "uf"]
    return join_null_safe(area_totals, denominators, join_keys, "inner").selectExpr(
        "ano",
        *join_keys,
        "accidents",
        "deaths",
        "inhabitants",
        "fleet",
        "100000D * deaths / inhabitants AS deaths_per_100k",
        "10000D * deaths / fleet AS deaths_per_10k_vehicles",
    )


def rank_localities_by_deaths(
    accidents: DataFrame, localities: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top localities by deaths per year and state, breaking ties by locality key."""
    current_localities = get_current_localities(localities, "uf", "municipio")
    locality_totals = (
        _count_accidents_and_deaths(accidents, "ano", F.year)
        .filter("deaths > 0")
        .join(current_localities, "chv_localidade")
    )
    order_by = [F.desc("deaths"), F.col("chv_localidade")]
    return top_n_per_group(locality_totals, ["ano", "uf"], order_by, top_n).select(
        "ano", "uf", "rank_no", "chv_localidade", "municipio", "accidents", "deaths"
    )


def compute_monthly_trend(accidents: DataFrame, localities: DataFrame) -> DataFrame:
    """Compute monthly totals per state, with prior-year accidents and rolling 12-month deaths.

    The windows use range frames over calendar months, so months with no accidents count as zero.
    """
    monthly_totals = (
        _count_accidents_and_deaths(accidents, "month", month_index)
        .join(get_current_localities(localities, "uf"), "chv_localidade", "left")
        .groupBy("uf", "month")
        .agg(F.sum("accidents").alias("accidents"), F.sum("deaths").alias("deaths"))
    )
    state_window = Window.partitionBy("uf").orderBy("month")
    prior_year_accidents = F.sum("accidents").over(state_window.rangeBetween(-12, -12))
    return monthly_totals.select(
        "uf",
        F.expr("int(month div 12 * 100 + month % 12 + 1) AS mes_ano"),
        "accidents",
        "deaths",
        F.coalesce(prior_year_accidents, F.lit(0)).alias("accidents_year_before"),
        F.sum("deaths")
        .over(state_window.rangeBetween(-11, 0))
        .alias("deaths_12_months"),
    )
