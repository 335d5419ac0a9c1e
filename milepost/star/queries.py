"""Build individual gold tables from a directory of combined deliveries, without validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.cleaning.rules import clean
from milepost.domains import ACCIDENTS, LOCALITIES, VEHICLES, VICTIMS, cast_columns
from milepost.sources.deliveries import read_domain, read_domains
from milepost.star import model
from milepost.star.dimensions import assign_keys, build_dimension
from milepost.star.facts import build_star, build_parent_lookup


def dim_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from accident dates, with one null member for unparseable dates."""
    return build_dimension(model.DATE, read_domain(spark, data_dir, ACCIDENTS))


def dim_localidade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the locality dimension, with one row per distinct version of each locality."""
    return build_dimension(model.LOCALITY, read_domain(spark, data_dir, LOCALITIES))


def dim_condicao_via(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the road condition dimension from the distinct road attributes of accident rows."""
    return build_dimension(
        model.ROAD_CONDITION, read_domain(spark, data_dir, ACCIDENTS)
    )


def dim_vitima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the victim profile dimension from distinct combinations of victim attributes."""
    return build_dimension(model.VICTIM_PROFILE, read_domain(spark, data_dir, VICTIMS))


def dim_tipo_veiculo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle type dimension from distinct pairs of type and foreign-vehicle flag."""
    return build_dimension(model.VEHICLE_TYPE, read_domain(spark, data_dir, VEHICLES))


def accident_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and locality that vehicles inherit from the first row per accident number."""
    accidents_df = read_domain(spark, data_dir, ACCIDENTS)
    return build_parent_lookup(
        accidents_df, "num_acidente", [*cast_columns("data_acidente"), "chv_localidade"]
    )


def fato_acidente(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the accident fact table, with one row per accident row and locality version."""
    sources = read_domains(spark, data_dir, ACCIDENTS, LOCALITIES)
    return build_star([model.ACCIDENT_FACT], sources)[model.ACCIDENT_FACT.name]


def fato_vitima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the victim fact table, with one row per victim row and locality version.

    The date and locality come from the victim row itself.
    """
    sources = read_domains(spark, data_dir, VICTIMS, ACCIDENTS, LOCALITIES)
    return build_star([model.VICTIM_FACT], sources)[model.VICTIM_FACT.name]


def fato_veiculo_acidente(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle fact table, with one row per vehicle row and accident locality version."""
    sources = read_domains(spark, data_dir, VEHICLES, ACCIDENTS, LOCALITIES)
    return build_star([model.VEHICLE_FACT], sources)[model.VEHICLE_FACT.name]


def cleaned_road_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the road dimension with silver cleaning, counting raw members per cleaned member."""
    attributes = [field.value() for field in model.ROAD_CONDITION.attributes]
    raw_members_df = (
        read_domain(spark, data_dir, ACCIDENTS).groupBy(*attributes).count()
    )
    cleaned_df = (
        clean(raw_members_df, ACCIDENTS.legacy_feed)
        .groupBy(*attributes)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("raw_members"))
    )
    return assign_keys(model.ROAD_CONDITION, cleaned_df)
