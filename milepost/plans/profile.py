"""Profile raw CSV files before any transformation."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.packed import pack_datasets
from milepost.profiling.distributions import distributions
from milepost.profiling.profile import Profile, build_profile
from milepost.profiling.values import ValueCounts
from milepost.runtime.scratch import stage_with_metrics
from milepost.runtime.threads import map_concurrently
from milepost.sources.csv_files import CsvFormat, read_csv
from milepost.sources.landing import LandingFolder

logger = logging.getLogger(__name__)


def profile_landing(
    landing: LandingFolder,
    dataset: str | None = None,
    output_dir: str | None = None,
    guess_dates: bool = False,
) -> Profile:
    """Profile one or all domains in a landing folder, exporting reports if ``output_dir`` is set."""
    packed = landing.read(dataset).packed()
    if dataset is not None and not packed.schemas:
        raise FileNotFoundError(f"No files of {dataset} in {landing.path}")
    return _export_profile(build_profile(packed, guess_dates), output_dir)


def compute_column_distributions(
    landing: LandingFolder,
    dataset: str | None = None,
    column: str | None = None,
    top: int = 10,
    bins: int = 30,
) -> DataFrame:
    """Compute the most frequent values and histograms for all or selected landed columns.

    Logs a warning if the selection has no values, or if ``column`` has no numeric values.
    """
    value_counts = ValueCounts.of(landing.read(dataset).packed(column)).staged()
    result, metrics = stage_with_metrics(
        distributions(value_counts, top, bins),
        items=F.count("*"),
        bins=F.count("lower_edge"),
    )
    selection = f"{column or 'any column'} of {dataset or 'any dataset'}"
    if not metrics["items"]:
        logger.warning("There are no values in %s", selection)
    elif column is not None and not metrics["bins"]:
        logger.warning(
            "There are no numbers in %s, so there is no histogram", selection
        )
    return result


def profile_files(
    spark: SparkSession,
    paths: Mapping[str, str],
    output_dir: str | None = None,
    csv_format: CsvFormat = CsvFormat(),
    max_rows: int | None = None,
    guess_dates: bool = False,
) -> Profile:
    """Profile files, folders or globs keyed by dataset name, reading up to ``max_rows`` of each."""
    tables = map_concurrently(
        spark, lambda path: read_csv(spark, path, csv_format, max_rows), paths.values()
    )
    packed = pack_datasets(dict(zip(paths, tables, strict=True)))
    return _export_profile(build_profile(packed, guess_dates), output_dir)


def _export_profile(profile: Profile, output_dir: str | None) -> Profile:
    if output_dir:
        profile.export(output_dir)
    return profile
