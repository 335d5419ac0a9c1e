"""Data quality queries over a folder of combined deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.domains import ACCIDENTS, LOCALITIES, VEHICLES, VICTIMS
from milepost.operators.frames import stack
from milepost.quality import links
from milepost.quality.coercion import count_coercion_losses
from milepost.quality.keys import count_null_keys
from milepost.sources.deliveries import (
    INITIAL_LOAD_END,
    delivered,
    read_domain,
    read_domains,
)
from milepost.star.dimensions import build_dimensions
from milepost.star.facts import resolve_keys
from milepost.star.model import DIMENSIONS, FACTS, TABLES


def null_key_check(
    spark: SparkSession, data_dir: str, cutoff: str = INITIAL_LOAD_END
) -> DataFrame:
    """Count unresolved fact rows per foreign key, using dimensions from deliveries before ``cutoff``."""
    sources = read_domains(spark, data_dir)
    dimensions = build_dimensions(DIMENSIONS, delivered(sources, before=cutoff))
    return stack(
        count_null_keys(
            fact.name, resolve_keys(fact, sources, dimensions), fact.foreign_keys
        )
        for fact in FACTS
    )


def unresolved_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unresolved dates and locality keys that would fail a full gold load."""
    return links.find_unresolved_values(
        read_domains(spark, data_dir, ACCIDENTS, VICTIMS, LOCALITIES)
    )


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that silently become null when cast to integers and dates for gold."""
    return count_coercion_losses(read_domains(spark, data_dir))


def locality_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much localities with multiple versions inflate fact row and death counts."""
    return links.compute_locality_fanout(
        read_domains(spark, data_dir, LOCALITIES, ACCIDENTS, VICTIMS)
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find victims and vehicles whose accident number is unmatched, null or formatted differently."""
    return links.find_orphans(
        read_domains(spark, data_dir, VICTIMS, VEHICLES, ACCIDENTS)
    )


def accident_victim_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents whose reported people or death counts don't match their victim rows."""
    return links.find_victim_mismatches(
        read_domain(spark, data_dir, ACCIDENTS), read_domain(spark, data_dir, VICTIMS)
    )
