"""Load a fact table one delivery at a time, so that an interrupted load can resume."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.domains import Sources
from milepost.operators.frames import stack
from milepost.operators.ordering import nulls_last, number_rows
from milepost.plans.gold import LOADED_FILES, read_tables, find_unloaded_files
from milepost.plans.ledger import filter_by_files
from milepost.quality.keys import any_null
from milepost.runtime.scratch import scratch_scope, stage
from milepost.runtime.threads import run_concurrently
from milepost.sinks.store import Snapshot, TableStore, Transaction
from milepost.sources.deliveries import list_delivery_dates
from milepost.star.facts import resolve_keys, version_keys
from milepost.star.schema import Fact

logger = logging.getLogger(__name__)


def unresolved_table_name(fact: Fact) -> str:
    """Return the name of the quarantine table for fact rows with a null foreign key."""
    return f"{fact.name}_unresolved"


def read_loaded_and_unresolved(snapshot: Snapshot, fact: Fact) -> DataFrame:
    """Return the union of the fact's loaded and unresolved rows, with a ``loaded`` flag."""
    table_names = {True: fact.name, False: unresolved_table_name(fact)}
    return stack(
        snapshot.read(name).withColumn("loaded", F.lit(is_loaded))
        for is_loaded, name in table_names.items()
    )


def create_fact_with_lineage(txn: Transaction, fact: Fact) -> None:
    """Create the fact table and its unresolved table if absent, both with lineage columns."""
    key_ddl, *field_ddls = (f"{field.name} {field.data_type}" for field in fact.fields)
    columns_ddl = ", ".join(["row_id bigint", "reference_date string", *field_ddls])
    txn.create_if_absent(fact.name, f"{key_ddl}, {columns_ddl}")
    txn.create_if_absent(unresolved_table_name(fact), columns_ddl)


def split_and_assign_keys(
    fact: Fact, resolved: DataFrame, start_key: int
) -> tuple[DataFrame, DataFrame]:
    """Split the input into loadable and unresolved rows.

    Loadable rows get surrogate keys from ``start_key``, ordered by delivery and source order.
    """
    staged = stage(resolved)
    is_unresolved = any_null(fact.foreign_keys)
    sort_order = nulls_last(["reference_date", "row_id", *version_keys(fact)])
    loadable = number_rows(
        staged.filter(~is_unresolved), sort_order, fact.key, start_key
    )
    return loadable, staged.filter(is_unresolved)


def append_split(
    txn: Transaction, fact: Fact, loadable: DataFrame, unresolved: DataFrame
) -> None:
    run_concurrently(
        txn.spark,
        lambda: txn.append(fact.name, loadable, fact.key),
        lambda: txn.append(unresolved_table_name(fact), unresolved),
    )


def load_by_delivery(
    store: TableStore,
    fact: Fact,
    sources: Sources,
    before_commit: Callable[[str], None] | None = None,
    batch_size: int = 8,
) -> list[str]:
    """Load pending files against the stored dimensions, oldest delivery first.

    A delivery's rows and its load record are committed atomically, so an interrupted run leaves
    nothing to roll back. ``before_commit`` is called with each delivery once it is written, and
    can abort the load by raising. Keys are resolved for ``batch_size`` deliveries at a time, which
    bounds the work lost to an interruption. Returns the dates of the loaded deliveries.

    Rows with a null foreign key are quarantined. Column limits aren't checked: a count that is too
    large is loaded as null.
    """
    with store.transaction() as txn:
        create_fact_with_lineage(txn, fact)
        txn.commit()
    fact_sources = {fact.domain: sources[fact.domain]}
    pending_files = find_unloaded_files(txn, fact_sources)
    pending_rows = filter_by_files(fact_sources, pending_files)[fact.domain]
    deliveries = list_delivery_dates(pending_files)
    dimensions = read_tables(txn, fact.dimensions)
    for batch in itertools.batched(deliveries, batch_size):
        with scratch_scope(store.spark), store.transaction() as txn:
            batch_sources = {
                fact.domain: pending_rows.filter(F.col("reference_date").isin(*batch))
            }
            resolved = resolve_keys(fact, batch_sources, dimensions, parents=sources)
            splits = split_and_assign_keys(fact, resolved, txn.next_key(fact.name))
            for delivery in batch:
                in_delivery = F.col("reference_date") == delivery
                append_split(txn, fact, *(df.filter(in_delivery) for df in splits))
                if before_commit:
                    before_commit(delivery)
                txn.append(LOADED_FILES, pending_files.filter(in_delivery))
                txn.commit()
                logger.info("%s: delivery %s loaded", fact.name, delivery)
    return deliveries
