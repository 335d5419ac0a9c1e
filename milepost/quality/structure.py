"""Schema drift and malformed record checks for landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.paths import path_order
from milepost.sources.landing import LandedFiles


def audit_structure(landed: LandedFiles) -> DataFrame:
    """Compare each file's header with its domain's first file and count malformed records."""
    baselines = landed.files.groupBy("domain_name").agg(
        F.min_by("header", path_order("source_relative_path")).alias("baseline")
    )
    files_with_counts = landed.scan.with_record_counts(landed.files)
    return files_with_counts.join(baselines, "domain_name").selectExpr(
        "source_relative_path",
        "domain_name",
        "array_join(sort_array(array_except(header, baseline)), ';') AS added_columns",
        "array_join(sort_array(array_except(baseline, header)), ';') AS missing_columns",
        "array_intersect(header, baseline) != array_intersect(baseline, header) AS reordered",
        "record_count",
        "short_records",
        "surplus_records",
    )
