"""Silver to gold: strict, atomic loads.

A load with an unresolved foreign key, or a value that exceeds a length or range limit, is not
committed, so readers still see the previous tables. Its report lists every violation with its
table and row count.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.cleaning.date_formats import count_unparseable_dates
from milepost.domains import Sources
from milepost.operators.ordering import preview
from milepost.plans import ledger
from milepost.quality.keys import any_null
from milepost.quality.limits import audit_limits
from milepost.runtime.scratch import scratch_scope, stage_with_metrics
from milepost.runtime.threads import map_concurrently, run_concurrently
from milepost.sinks.store import Snapshot, TableStore, Transaction
from milepost.sources.deliveries import delivered
from milepost.star.dimensions import build_dimensions
from milepost.star.facts import Tables, assign_fact_keys, resolve_keys
from milepost.star.model import DIMENSIONS, FACTS, TABLES
from milepost.star.schema import Dimension, Fact, Table

logger = logging.getLogger(__name__)

# Ledger table that tracks the source files already loaded into the facts.
LOADED_FILES = "loaded_files"


class LoadValidationError(ValueError):
    """Raised when a load fails validation and publishes nothing."""


@dataclass(frozen=True)
class Violation:
    """A failed rule: ``null_key`` in a gold table, or ``length`` or ``range`` in a source domain."""

    table_name: str
    column_name: str
    rule: str
    rows: int

    def __str__(self) -> str:
        return f"{self.table_name}.{self.column_name}: {self.rule} in {self.rows} rows"


@dataclass
class LoadReport:
    """Per-table row counts and violations for a load, whether or not it was published.

    ``unreadable_dates`` counts, by domain, the dates that are present but unparseable and are
    loaded as unknown.
    """

    built_rows: dict[str, int] = field(default_factory=dict)
    null_key_rows: dict[str, int] = field(default_factory=dict)
    unreadable_dates: dict[str, int] = field(default_factory=dict)
    faults: list[Violation] = field(default_factory=list)

    @property
    def published(self) -> bool:
        return not self.faults

    @property
    def reasons(self) -> str:
        return "; ".join(sorted(map(str, self.faults)))

    def require_published(self) -> None:
        if self.faults:
            raise LoadValidationError(self.reasons)


def create_tables(store: TableStore) -> None:
    """Create any of the eight gold tables that are missing, as empty tables."""
    with store.transaction() as txn:
        if not all(txn.has(table.name) for table in TABLES):
            for table in TABLES:
                txn.create_if_absent(table.name, table.schema)
            txn.commit()


def read_tables(
    snapshot: Snapshot, tables: Iterable[Table] = TABLES
) -> dict[str, DataFrame]:
    return {table.name: snapshot.read(table.name) for table in tables}


def preview_tables(
    snapshot: Snapshot, rows: int = 5
) -> dict[str, tuple[int, DataFrame]]:
    """Return each gold table's row count and first rows."""
    return {
        table.name: (
            snapshot.tables[table.name].row_count,
            preview(snapshot.read(table.name), table.key, rows),
        )
        for table in TABLES
    }


def refresh_all(store: TableStore, sources: Sources) -> LoadReport:
    """Rebuild the five dimensions and then the three facts, regenerating all surrogate keys."""
    create_tables(store)
    with store.transaction() as txn:
        return _load("Full refresh", txn, sources, TABLES)


def refresh_facts(store: TableStore, sources: Sources) -> LoadReport:
    """Rebuild the three facts against the stored dimensions, preserving the dimension keys."""
    create_tables(store)
    with store.transaction() as txn:
        return _load("Facts refresh", txn, sources, FACTS)


def append_deliveries(
    store: TableStore,
    sources: Sources,
    since: str | None = None,
    before: str | None = None,
) -> LoadReport:
    """Append the deliveries from ``since`` until ``before``, continuing each fact's key sequence.

    Vehicles are joined to accidents from all deliveries until ``before``. Files already loaded are
    skipped, so retries are idempotent and a late-arriving file of a known delivery is added once.
    """
    create_tables(store)
    with store.transaction() as txn:
        candidate_sources = _select_fact_sources(delivered(sources, since, before))
        new_files_df = find_unloaded_files(txn, candidate_sources)
        load_name = f"Append from {since or 'the start'} until {before or 'now'}"
        parent_sources = delivered(sources, before=before)
        return _load(
            load_name,
            txn,
            ledger.filter_by_files(candidate_sources, new_files_df),
            FACTS,
            new_files_df,
            parent_sources,
        )


def find_unloaded_files(snapshot: Snapshot, sources: Sources) -> DataFrame:
    """Return the files in ``sources`` that have not been loaded yet."""
    has_facts = any(
        snapshot.next_key(fact.name) > 1 for fact in FACTS if fact.domain in sources
    )
    if has_facts and not snapshot.has(LOADED_FILES):
        raise LoadValidationError(
            f"{snapshot.root} doesn't say which files it holds; refresh its facts"
        )
    return ledger.find_new_files(snapshot, LOADED_FILES, sources)


def seed_dimensions(
    store: TableStore, sources: Sources, dimensions: Sequence[Dimension] = DIMENSIONS
) -> None:
    """Populate empty dimensions, without validation, for fact loads to run against.

    Non-empty dimensions are skipped, because stored facts may reference their keys.
    """
    with scratch_scope(store.spark), store.transaction() as txn:
        if empty_dims := [dim for dim in dimensions if txn.next_key(dim.name) == 1]:
            write_dimensions(txn, build_dimensions(empty_dims, sources))
            txn.commit()


def write_dimensions(txn: Transaction, dimension_dfs: Tables) -> None:
    """Overwrite each stored dimension that has an entry in ``dimension_dfs``."""

    def write_dimension(dimension: Dimension) -> None:
        txn.replace(dimension.name, dimension_dfs[dimension.name], dimension.key)

    map_concurrently(
        txn.spark,
        write_dimension,
        [dim for dim in DIMENSIONS if dim.name in dimension_dfs],
    )


def _select_fact_sources(sources: Sources) -> Sources:
    return {
        fact.domain: sources[fact.domain] for fact in FACTS if fact.domain in sources
    }


def _load(
    load_name: str,
    txn: Transaction,
    sources: Sources,
    tables: Sequence[Table],
    appended_files_df: DataFrame | None = None,
    parent_sources: Sources | None = None,
) -> LoadReport:
    """Build and validate ``tables``, and commit only if there are no violations."""
    spark, report = txn.spark, LoadReport()
    if missing_domains := sorted({table.domain for table in tables} - set(sources)):
        raise ValueError(f"{load_name} needs the domains {', '.join(missing_domains)}")
    with scratch_scope(spark):
        resolved_facts, limit_violations, report.unreadable_dates = run_concurrently(
            spark,
            lambda: _build_tables(txn, sources, tables, parent_sources, report),
            lambda: audit_limits(sources, tables).filter("violations > 0").collect(),
            lambda: count_unparseable_dates(sources),
        )
        report.faults += [Violation(*row[:4]) for row in limit_violations]
        if report.faults:
            logger.warning("%s refused: %s", load_name, report.reasons)
            return report
        write = txn.replace if appended_files_df is None else txn.append

        def write_fact(fact: Fact) -> None:
            start_key = 1 if appended_files_df is None else txn.next_key(fact.name)
            write(
                fact.name,
                assign_fact_keys(fact, resolved_facts[fact.name], start_key),
                fact.key,
            )

        run_concurrently(
            spark,
            lambda: map_concurrently(spark, write_fact, FACTS),
            lambda: write(
                LOADED_FILES,
                appended_files_df
                or ledger.build_ledger_entries(_select_fact_sources(sources)),
            ),
        )
    txn.commit()
    for table in tables:
        logger.info(
            "%s: %s has %d rows",
            load_name,
            table.name,
            txn.tables[table.name].row_count,
        )
    return report


def _build_tables(
    txn: Transaction,
    sources: Sources,
    tables: Sequence[Table],
    parent_sources: Sources | None,
    report: LoadReport,
) -> Tables:
    """Return the facts with foreign keys resolved but no surrogate keys assigned yet.

    Any dimensions in ``tables`` are written concurrently.
    """
    if tables == FACTS:
        dimension_dfs = read_tables(txn, DIMENSIONS)
    else:
        dimension_dfs = build_dimensions(DIMENSIONS, sources)
    resolved_facts = {}

    def build_table(table: Table) -> None:
        if isinstance(table, Fact):
            resolved_df = resolve_keys(
                table, sources, dimension_dfs, parent_sources, origin=["row_id"]
            )
            resolved_facts[table.name] = _stage_and_count_null_keys(
                table, resolved_df, report
            )
        else:
            txn.replace(table.name, dimension_dfs[table.name], table.key)
            report.built_rows[table.name] = txn.tables[table.name].row_count

    map_concurrently(txn.spark, build_table, tables)
    return resolved_facts


def _stage_and_count_null_keys(
    fact: Fact, resolved_df: DataFrame, report: LoadReport
) -> DataFrame:
    """Stage a fact, count its null foreign keys in the same pass, and update ``report``."""
    null_counts = {key: F.expr(f"count_if({key} IS NULL)") for key in fact.foreign_keys}
    staged_df, metrics = stage_with_metrics(
        resolved_df,
        compact=True,
        built=F.count("*"),
        unresolved=F.count_if(any_null(fact.foreign_keys)),
        **null_counts,
    )
    report.built_rows[fact.name] = metrics["built"]
    report.null_key_rows[fact.name] = metrics["unresolved"]
    report.faults.extend(
        [
            Violation(fact.name, key, "null_key", metrics[key])
            for key in null_counts
            if metrics[key]
        ]
    )
    return staged_df
