"""Analytics queries that read directly from a directory of unioned deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics.allocation import allocate_unknown_victims
from milepost.analytics.black_spots import find_black_spots
from milepost.analytics.duplicates import find_duplicate_clusters
from milepost.analytics.exposure import estimate_expected_accidents
from milepost.analytics.outcomes import impute_severity, score_fatality
from milepost.analytics.segments import build_risk_profiles, segment_localities
from milepost.domains import ACCIDENTS, LOCALITIES, VICTIMS
from milepost.sources.deliveries import INITIAL_LOAD_END, read_domain


def duplicate_report_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate accident reports within 30 minutes and about 110 metres of each other."""
    return find_duplicate_clusters(read_domain(spark, data_dir, ACCIDENTS))


def accident_black_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of adjacent 220-metre cells with at least three accidents each."""
    return find_black_spots(read_domain(spark, data_dir, ACCIDENTS))


def unknown_victim_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate victims per locality, age band and gender, allocating unknowns proportionally."""
    return allocate_unknown_victims(read_domain(spark, data_dir, VICTIMS))


def fatal_accident_model(
    spark: SparkSession, data_dir: str, from_year: int = 2023
) -> DataFrame:
    """Predict each recent accident's fatality probability, training on earlier road conditions."""
    return score_fatality(read_domain(spark, data_dir, ACCIDENTS), from_year)


def injury_severity_imputation(
    spark: SparkSession, data_dir: str, cutoff: str = INITIAL_LOAD_END
) -> DataFrame:
    """Predict severity probabilities for victims that are unlabelled or delivered since ``cutoff``."""
    victims, accidents = (
        read_domain(spark, data_dir, domain) for domain in (VICTIMS, ACCIDENTS)
    )
    return impute_severity(victims, accidents, cutoff)


def expected_accidents_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each locality's accident count with the prediction from population and fleet size."""
    return estimate_expected_accidents(
        read_domain(spark, data_dir, ACCIDENTS),
        read_domain(spark, data_dir, LOCALITIES),
    )


def locality_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster localities into four segments by their night, fast-road and fatal accident shares."""
    return segment_localities(
        build_risk_profiles(read_domain(spark, data_dir, ACCIDENTS))
    )
