"""Entry points that build each report directly from a folder of concatenated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.domains import ACCIDENTS, LOCALITIES, VEHICLES, VICTIMS, Domain
from milepost.reports import accidents, places, star
from milepost.sinks.files import write_dataset
from milepost.sources.deliveries import read_domains
from milepost.star.cube import SilverCube


def _read_cube(
    spark: SparkSession, data_dir: str, *extra_domains: Domain
) -> SilverCube:
    return SilverCube(
        read_domains(spark, data_dir, ACCIDENTS, LOCALITIES, *extra_domains)
    )


def _read_accidents_and_domain(
    spark: SparkSession, data_dir: str, domain: Domain
) -> list[DataFrame]:
    return list(read_domains(spark, data_dir, ACCIDENTS, domain).values())


def accidents_by_month_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accidents and deaths by month and region."""
    return star.by_month_and_region(_read_cube(spark, data_dir))


def road_condition_lethality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deaths per 100 accidents by time of day, speed limit and carriageway type."""
    return star.lethality_by_road(_read_cube(spark, data_dir))


def victim_outcome_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count victim facts, deaths and injuries by age band, gender and role, with all subtotals."""
    return star.victim_outcomes(_read_cube(spark, data_dir, VICTIMS))


def vehicle_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of vehicle types involved in accidents by year and state."""
    return star.vehicle_mix(_read_cube(spark, data_dir, VEHICLES))


def weekday_phase_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by year and day of week, pivoted on time of day."""
    return star.weekday_by_phase(_read_cube(spark, data_dir))


def three_fact_drill_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine accident, victim and vehicle totals by month and state."""
    return star.drill_across(_read_cube(spark, data_dir, VICTIMS, VEHICLES))


def accident_wide_table(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write one denormalized row per accident to ``output_path``, or scratch space by default."""
    return write_dataset(
        accidents.build_wide_table(read_domains(spark, data_dir)), output_path
    )


def alcohol_fatality_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of fatal accidents with and without suspected driver alcohol use."""
    return accidents.fatality_by_alcohol(
        *_read_accidents_and_domain(spark, data_dir, VICTIMS)
    )


def vehicle_type_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and fatal accidents for each pair of co-occurring vehicle types."""
    return accidents.count_vehicle_type_pairs(
        *_read_accidents_and_domain(spark, data_dir, VEHICLES)
    )


def death_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly per-capita and per-vehicle death rates at state, region and country level."""
    return places.compute_death_rates(
        *_read_accidents_and_domain(spark, data_dir, LOCALITIES)
    )


def deadliest_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten localities by road deaths for each year and state."""
    return places.rank_localities_by_deaths(
        *_read_accidents_and_domain(spark, data_dir, LOCALITIES)
    )


def state_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals per state, with prior-year accidents and rolling 12-month deaths."""
    return places.compute_monthly_trend(
        *_read_accidents_and_domain(spark, data_dir, LOCALITIES)
    )
