"""History queries over a directory of accumulated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.domains import ACCIDENTS, LOCALITIES
from milepost.history import accidents, localities
from milepost.sinks.store import open_store
from milepost.sources.deliveries import read_domain


def locality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every locality version with the range of deliveries for which it was valid."""
    return localities.build_locality_versions(read_domain(spark, data_dir, LOCALITIES))


def accident_locality_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locality record in effect in each accident row's month."""
    return localities.join_locality_as_of(
        read_domain(spark, data_dir, ACCIDENTS),
        read_domain(spark, data_dir, LOCALITIES),
    )


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, repeated and corrected accident rows in each delivery."""
    return accidents.classify_changes(read_domain(spark, data_dir, ACCIDENTS))


def monthly_totals_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate monthly totals per delivery to reflect late-arriving and corrected accidents."""
    return accidents.restate_monthly_totals(read_domain(spark, data_dir, ACCIDENTS))


def approx_distinct_accidents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarize new deliveries, then estimate distinct accident counts from the summaries alone."""
    store = open_store(spark, store_dir)
    accidents.summarize_deliveries(store, read_domain(spark, data_dir, ACCIDENTS))
    return accidents.estimate_distinct_accidents(store.read(accidents.SUMMARY_TABLE))
