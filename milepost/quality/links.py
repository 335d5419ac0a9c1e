"""Referential integrity and consistency audits across the four domains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.domains import (
    ACCIDENTS,
    LOCALITIES,
    VEHICLES,
    VICTIMS,
    Domain,
    Sources,
    cast_column,
)
from milepost.functions.numbers import total
from milepost.history.current import current_accidents, victim_totals
from milepost.operators.frames import stack
from milepost.operators.joins import join_null_safe, skew_safe_join
from milepost.star.dimensions import distinct_members
from milepost.star.model import LOCALITY


def find_unresolved_values(sources: Sources) -> DataFrame:
    """Find locality keys and dates in the fact sources that would have no matching dimension row."""

    def find_unmatched(domain: Domain, column: str, lookup_domain: Domain) -> DataFrame:
        value = cast_column(column).alias("value")
        value_counts_df = (
            sources[domain.name]
            .select(value, "row_id")
            .groupBy("value")
            .agg(F.count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
        )
        lookup_df = sources[lookup_domain.name].select(value).distinct()
        return join_null_safe(
            value_counts_df, lookup_df, ["value"], "left_anti"
        ).select(
            F.lit(domain.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("value").cast("string"),
            "row_count",
            "first_row_id",
        )

    return stack(
        [
            find_unmatched(ACCIDENTS, "chv_localidade", LOCALITIES),
            find_unmatched(VICTIMS, "chv_localidade", LOCALITIES),
            find_unmatched(VICTIMS, "data_acidente", ACCIDENTS),
        ]
    )


def compute_locality_fanout(sources: Sources) -> DataFrame:
    """Count the fact rows and deaths added by join fan-out for each locality with multiple versions."""
    locality_key = cast_column("chv_localidade").alias("localidade")
    marker = F.lit(1)
    deaths = cast_column("qtde_obitos").alias("deaths")
    combined_df = stack(
        [
            distinct_members(LOCALITY, sources[LOCALITIES.name]).select(
                "localidade", marker.alias("version")
            ),
            sources[ACCIDENTS.name].select(
                locality_key, marker.alias("accident"), deaths
            ),
            sources[VICTIMS.name].select(locality_key, marker.alias("victim")),
        ]
    )
    locality_counts_df = combined_df.groupBy("localidade").agg(
        F.count("version").alias("versions"),
        F.count("accident").alias("accident_rows"),
        F.count("victim").alias("victim_rows"),
        total("deaths").alias("deaths"),
    )
    return locality_counts_df.filter("versions > 1").selectExpr(
        "* EXCEPT (deaths)",
        "accident_rows * (versions - 1) AS extra_accident_facts",
        "victim_rows * (versions - 1) AS extra_victim_facts",
        "deaths * (versions - 1) AS extra_deaths",
    )


def find_orphans(sources: Sources) -> DataFrame:
    """Find victim and vehicle rows with no parent accident, and suggest a match by numeric key."""
    accidents_df = sources[ACCIDENTS.name].filter(F.col("num_acidente").isNotNull())
    numeric_key = cast_column("num_acidente").alias("number")
    children_df = stack(
        sources[domain.name].select(
            F.lit(domain.name).alias("table_name"), "row_id", "num_acidente"
        )
        for domain in (VICTIMS, VEHICLES)
    )
    raw_keys_df = accidents_df.select("num_acidente").distinct()
    unmatched_df = skew_safe_join(
        children_df, raw_keys_df, ["num_acidente"], "left_anti"
    ).select("*", numeric_key)
    first_row_id = F.min(F.when(F.col("number").isNotNull(), F.col("row_id")))
    candidates_df = (
        accidents_df.select(numeric_key, "row_id")
        .groupBy("number")
        .agg(first_row_id.alias("meant"))
    )
    reason = (
        F.when(F.col("num_acidente").isNull(), "no_number")
        .when(F.col("meant").isNotNull(), "other_spelling")
        .otherwise("no_accident")
    )
    return skew_safe_join(
        unmatched_df,
        candidates_df,
        ["number"],
        keys_from=children_df.select(numeric_key),
    ).select(
        *children_df.columns,
        reason.alias("reason"),
        F.col("meant").alias("accident_row_id"),
    )


def find_victim_mismatches(accidents_df: DataFrame, victims_df: DataFrame) -> DataFrame:
    """Find accidents whose reported people or death counts don't match their victim rows."""
    reported_df = current_accidents(
        accidents_df,
        cast_column("qtde_envolvidos").alias("stated_people"),
        cast_column("qtde_obitos").alias("stated_deaths"),
    )
    mismatch_reason = F.expr("""CASE WHEN people IS NULL THEN 'no_victims'
                WHEN stated_people IS NULL OR stated_deaths IS NULL THEN 'unreadable'
                WHEN stated_deaths != deaths THEN 'deaths_differ'
                WHEN stated_people != people THEN 'people_differ' END""")
    comparison_df = reported_df.join(
        victim_totals(victims_df), "num_acidente", "left"
    ).select(
        "num_acidente",
        mismatch_reason.alias("problem"),
        "stated_people",
        "stated_deaths",
        F.coalesce("people", F.lit(0)).alias("victim_people"),
        F.coalesce("deaths", F.lit(0)).alias("victim_deaths"),
    )
    return comparison_df.filter(F.col("problem").isNotNull())
