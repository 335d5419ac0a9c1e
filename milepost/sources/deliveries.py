"""Read deliveries that are already consolidated into one Parquet table per domain."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.domains import DOMAINS, Domain, Sources
from milepost.operators.frames import stack

# Exclusive end date of the warehouse's initial load. This is the default cutoff for
# splitting deliveries in trial runs and holdout scoring.
INITIAL_LOAD_END = "20230701"


def read_domain(spark: SparkSession, data_dir: str, domain: Domain) -> DataFrame:
    """Read ``<data_dir>/<domain>.parquet``."""
    string_columns = (*domain.columns, "source_relative_path", "reference_date")
    schema = ", ".join(
        ["row_id bigint", *(f"{name} string" for name in string_columns)]
    )
    return spark.read.schema(schema).parquet(f"{data_dir}/{domain.name}.parquet")


def read_domains(spark: SparkSession, data_dir: str, *domains: Domain) -> Sources:
    """Read the given domains, or all four by default."""
    return {
        domain.name: read_domain(spark, data_dir, domain)
        for domain in domains or DOMAINS
    }


def delivered(
    sources: Sources, since: str | None = None, before: str | None = None
) -> Sources:
    """Filter each source to delivery dates from ``since`` (inclusive) to ``before`` (exclusive)."""
    condition = F.lit(True)
    if since is not None:
        condition &= F.col("reference_date") >= since
    if before is not None:
        condition &= F.col("reference_date") < before
    return {name: df.filter(condition) for name, df in sources.items()}


def list_delivery_dates(*tables: DataFrame) -> list[str]:
    """Return the distinct delivery dates across the tables, oldest first."""
    dates = stack(table.select("reference_date") for table in tables).distinct()
    return sorted(row.reference_date for row in dates.collect())


def iter_yearly_batches(df: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield each delivery year with its rows, oldest first."""
    dates = list_delivery_dates(df)
    for year in sorted({date[:4] for date in dates}):
        year_dates = [date for date in dates if date[:4] == year]
        yield year, df.filter(F.col("reference_date").isin(year_dates))
