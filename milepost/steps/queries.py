"""Queries that each run one pipeline step on a directory of combined deliveries.

Rows retain their ``row_id`` for lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.cleaning.rules import CURRENT_FEED_ALIASES, clean
from milepost.domains import (
    ACCIDENTS,
    DOMAINS,
    LOCALITIES,
    PEOPLE_COUNTS,
    ROAD_FLAGS,
    VEHICLES,
    VICTIMS,
    cast_column,
)
from milepost.functions import paths, text
from milepost.functions.numbers import as_number
from milepost.operators.dedup import first_per_key
from milepost.operators.frames import select_and_rename, stack
from milepost.operators.ordering import (
    nulls_last,
    number_by_position,
    number_rows,
    preview,
)
from milepost.operators.packed import pack_datasets
from milepost.plans import gold
from milepost.profiling.profile import build_profile
from milepost.profiling.queries import read_datasets
from milepost.profiling.summaries import count_duplicates
from milepost.quality.keys import audit_keys, count_rows
from milepost.runtime.scratch import scratch_path, stage
from milepost.runtime.threads import map_concurrently
from milepost.sinks.store import open_store
from milepost.sources.deliveries import (
    INITIAL_LOAD_END,
    delivered,
    read_domain,
    read_domains,
)
from milepost.star import model
from milepost.star.dimensions import build_dimension, distinct_members
from milepost.star.facts import (
    Tables,
    join_surrogate_key,
    build_star,
    prepare_fact_inputs,
)
from milepost.star.schema import Dimension, Fact


def domain_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the domain and delivery date from each accident row's source file name."""
    path = F.col("source_relative_path")
    return read_domain(spark, data_dir, ACCIDENTS).select(
        "row_id",
        paths.domain_name(path).alias("domain_name"),
        paths.delivery_date(path).alias("reference_date"),
    )


def normalize_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the three road flags of each accident row."""
    flag_cols = (text.normalize_flag(name).alias(name) for name in ROAD_FLAGS)
    return read_domain(spark, data_dir, ACCIDENTS).select("row_id", *flag_cols)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each vehicle row's accident number to integer, and its count to number and integer."""
    return read_domain(spark, data_dir, VEHICLES).select(
        "row_id",
        cast_column("num_acidente").alias("num_acidente"),
        as_number("qtde_veiculos").alias("count_as_number"),
        cast_column("qtde_veiculos").alias("count_as_integer"),
    )


def coerce_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed accident date of each victim row."""
    parsed_date = cast_column("data_acidente").alias("data")
    return read_domain(spark, data_dir, VICTIMS).select(
        "row_id", "data_acidente", parsed_date
    )


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year, month and weekday from each victim row's accident date."""
    derived_cols = (field.value() for field in model.DATE.derived)
    return coerce_datetime(spark, data_dir).select("row_id", "data", *derived_cols)


def domain_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flags of every row in all four domains, with cleaning enabled for their feeds."""
    return stack(
        clean(
            read_domain(spark, data_dir, domain), domain.feed, CURRENT_FEED_ALIASES
        ).select(F.lit(domain.name).alias("table_name"), "row_id", *domain.flags)
        for domain in DOMAINS
    )


def silver_victim_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each victim row's death and injury flags using the silver layer rules."""
    victims = read_domain(spark, data_dir, VICTIMS).select("row_id", *PEOPLE_COUNTS)
    return clean(victims, VICTIMS.legacy_feed).select(
        "row_id", "flag_obito", "flag_ferido"
    )


def gold_victim_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each victim row's death and injury flags using the gold layer rules."""
    flag_cols = (field.value() for field in model.VICTIM_FACT.measures)
    return read_domain(spark, data_dir, VICTIMS).select("row_id", *flag_cols)


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the locality columns and rename them to their gold names, without casting."""
    column_mapping = {field.source: field.name for field in model.LOCALITY.attributes}
    return select_and_rename(
        read_domain(spark, data_dir, LOCALITIES), {"row_id": "row_id"} | column_mapping
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct victim profiles, before surrogate keys are assigned."""
    return distinct_members(model.VICTIM_PROFILE, read_domain(spark, data_dir, VICTIMS))


def sort_nulls_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct victim profiles with their ``position`` in key order (nulls last)."""
    profiles = distinct_rows(spark, data_dir)
    return number_rows(profiles, nulls_last(profiles.columns), "position")


def dimension_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key of each locality version, with its locality and reference month."""
    versions = build_dimension(model.LOCALITY, read_domain(spark, data_dir, LOCALITIES))
    return versions.select("pk_localidade", "localidade", "ano_ref", "mes_ref")


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row for each locality key, with all of its columns."""
    localities = read_domain(spark, data_dir, LOCALITIES)
    return first_per_key(localities, ["chv_localidade"], "row_id").select(
        *localities.columns
    )


def date_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each victim row's date key, which is null if no accident has that date."""
    return _key_lookup(spark, data_dir, model.VICTIM_FACT, model.DATE)


def locality_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each accident row's locality keys, returning one row per locality version."""
    return _key_lookup(spark, data_dir, model.ACCIDENT_FACT, model.LOCALITY)


def composite_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each accident row's road condition key by joining on all six attributes."""
    return _key_lookup(spark, data_dir, model.ACCIDENT_FACT, model.ROAD_CONDITION)


def parent_attribute_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the date and locality that each vehicle row inherits from its parent accident."""
    sources = read_domains(spark, data_dir, VEHICLES, ACCIDENTS)
    return prepare_fact_inputs(model.VEHICLE_FACT, sources).select(
        "row_id", "data", "localidade"
    )


def fact_sequence_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each accident fact key to its source row and locality version."""
    staged_df = stage(locality_key_lookup(spark, data_dir).drop("localidade"))
    return number_by_position(
        staged_df, "row_id", ["pk_localidade"], model.ACCIDENT_FACT.key
    )


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each domain's rows, columns and duplicate rows, comparing all data columns."""
    return count_duplicates(pack_datasets(read_datasets(spark, data_dir)))


def profile_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all profile metrics for each column of the four domains."""
    return build_profile(pack_datasets(read_datasets(spark, data_dir))).figures()


def profile_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the complete profile as CSV, and read its overview back."""
    profile = build_profile(pack_datasets(read_datasets(spark, data_dir)))
    output_dir = scratch_path(spark, "profile")
    profile.export(output_dir)
    return spark.read.csv(
        f"{output_dir}/overview_summary", profile.overview().schema, header=True
    )


def stored_dimension_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dimensions and read back the surrogate and natural keys used in fact lookups."""
    store = open_store(spark)
    gold.seed_dimensions(store, read_domains(spark, data_dir))
    snapshot = store.snapshot()
    return stack(
        snapshot.read(dimension.name)
        .select(
            F.lit(dimension.name).alias("table_name"),
            F.col(dimension.key).alias("surrogate_key"),
            *(F.col(name).cast("string") for name in dimension.natural_key),
        )
        .unpivot(["table_name", "surrogate_key"], None, "column_name", "value")
        for dimension in model.DIMENSIONS
    )


def table_preview(spark: SparkSession, data_dir: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows of the accident fact table, ordered by key."""
    fact = model.ACCIDENT_FACT
    star_tables = build_star(
        [fact], read_domains(spark, data_dir, ACCIDENTS, LOCALITIES)
    )
    return preview(star_tables[fact.name], fact.key, num_rows)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold tables without validation and return the row count of each."""
    return count_rows(build_star(model.FACTS, read_domains(spark, data_dir)))


def _key_lookup(
    spark: SparkSession, data_dir: str, fact: Fact, dimension: Dimension
) -> DataFrame:
    required_domains = (
        domain for domain in DOMAINS if domain.name in (fact.domain, dimension.domain)
    )
    sources = read_domains(spark, data_dir, *required_domains)
    fact_df = prepare_fact_inputs(fact, sources).select(
        "row_id", *dimension.natural_key
    )
    return join_surrogate_key(
        fact_df, dimension, build_dimension(dimension, sources[dimension.domain])
    )
