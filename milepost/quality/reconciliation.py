"""Reconcile each landing file by counting its records independently in every layer."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.domains import DOMAINS, LOCALITIES, Sources
from milepost.operators.frames import stack
from milepost.quality.keys import any_null
from milepost.quality.silver import compute_file_counts
from milepost.runtime.scratch import stage, stage_with_metrics
from milepost.runtime.threads import run_concurrently
from milepost.sources.landing import LandingFolder
from milepost.sources.silver import read_silver_sources
from milepost.star.dimensions import build_dimensions
from milepost.star.facts import resolve_keys
from milepost.star.model import DATE, DIMENSIONS, FACTS

logger = logging.getLogger(__name__)

_PATH_COLUMN = "source_relative_path"
_FACT_METRICS = ("fact_rows", "null_key_rows", "undated_rows")


def reconcile(landing: LandingFolder, silver_dir: str) -> DataFrame:
    """Report each file's ``outcome`` and its row counts in landing, silver and unvalidated gold.

    The outcome is ``not_csv``, ``no_domain``, ``silver_only``, ``dimension`` or ``fact``, or
    ``withdrawn`` for a file that is in silver but no longer in landing. Metrics that don't apply are
    null. Count mismatches log a warning; filter on ``has_row_count_mismatch`` to find those files.
    """
    spark = landing.spark
    landing_counts_df, silver_counts_df, fact_counts_df = run_concurrently(
        spark,
        lambda: landing.read().counted_files.select(
            _PATH_COLUMN, "record_count", "surplus_records"
        ),
        lambda: compute_file_counts(spark, silver_dir),
        lambda: stage(
            _count_facts(read_silver_sources(spark, silver_dir, allow_absent=True))
        ),
    )
    domain_name = F.col("domain_name")
    outcome = F.col("outcome")
    files_df = (
        landing.all_files()
        .join(landing_counts_df, _PATH_COLUMN, "left")
        .join(
            silver_counts_df.groupBy(_PATH_COLUMN).agg(
                F.sum("row_count").alias("stored")
            ),
            _PATH_COLUMN,
            "full",
        )
        .join(fact_counts_df, _PATH_COLUMN, "left")
        .withColumn(
            "outcome",
            F.when(domain_name.isNull(), "withdrawn")
            .when(~F.col(_PATH_COLUMN).endswith(".csv"), "not_csv")
            .when(domain_name == "", "no_domain")
            .when(domain_name == LOCALITIES.feed, "dimension")
            .when(domain_name.isin([domain.feed for domain in DOMAINS]), "fact")
            .otherwise("silver_only"),
        )
    )
    is_ingested = ~outcome.isin("not_csv", "no_domain")
    report_df, mismatch_metrics = stage_with_metrics(
        files_df.select(
            _PATH_COLUMN,
            outcome,
            "record_count",
            "surplus_records",
            F.when(is_ingested, F.zeroifnull("stored")).alias("silver_rows"),
            *(
                F.when(outcome == "fact", F.zeroifnull(name)).alias(name)
                for name in _FACT_METRICS
            ),
        ),
        files=F.count_if(has_row_count_mismatch()),
        example=F.min(F.when(has_row_count_mismatch(), F.col(_PATH_COLUMN))),
    )
    if mismatch_metrics["files"]:
        logger.warning(
            "The counts of %(files)d files, such as %(example)s, don't add up",
            mismatch_metrics,
        )
    return report_df


def has_row_count_mismatch() -> Column:
    """Flag files whose silver row count differs from their retained records or exceeds their fact rows."""
    expected_rows = F.zeroifnull(F.col("record_count") - F.col("surplus_records"))
    silver_rows = F.col("silver_rows")
    return (
        (expected_rows != silver_rows) | (F.col("fact_rows") < silver_rows)
    ).eqNullSafe(True)


def _count_facts(sources: Sources) -> DataFrame:
    dimensions = build_dimensions(DIMENSIONS, sources)
    (unknown_date_key,) = (
        dimensions[DATE.name].filter("data IS NULL").agg(F.min(DATE.key)).first()
    )
    facts_df = stack(
        resolve_keys(fact, sources, dimensions, origin=[_PATH_COLUMN]).select(
            _PATH_COLUMN, DATE.key, any_null(fact.foreign_keys).alias("has_null_key")
        )
        for fact in FACTS
    )
    count_exprs = (
        F.count("*"),
        F.count_if("has_null_key"),
        F.count_if(F.col(DATE.key) == unknown_date_key),
    )
    return (
        facts_df.groupBy(_PATH_COLUMN)
        .agg(*count_exprs)
        .toDF(_PATH_COLUMN, *_FACT_METRICS)
    )
