"""The end-to-end pipeline, from landed files to published gold tables."""

from __future__ import annotations

from milepost.cleaning.date_formats import DateParsingOptions
from milepost.plans.gold import LoadReport, refresh_all
from milepost.plans.ingest import Ingestion
from milepost.runtime.scratch import scratch_scope
from milepost.sinks.store import TableStore
from milepost.sources.silver import read_silver_sources


def raw_to_gold(
    ingestion: Ingestion,
    gold_store: TableStore,
    date_options: DateParsingOptions = DateParsingOptions(),
) -> LoadReport:
    """Ingest the landing folder into silver, then rebuild gold from it."""
    ingestion.run()
    return silver_to_gold(ingestion.silver_dir, gold_store, date_options)


def silver_to_gold(
    silver_dir: str,
    gold_store: TableStore,
    date_options: DateParsingOptions = DateParsingOptions(),
) -> LoadReport:
    """Rebuild gold from the silver layer. Raises ``FileNotFoundError`` if a domain is missing."""
    with scratch_scope(gold_store.spark):
        return refresh_all(
            gold_store,
            date_options.standardize(read_silver_sources(gold_store.spark, silver_dir)),
        )
