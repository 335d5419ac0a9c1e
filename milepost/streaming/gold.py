"""Incremental loading of dimension and fact tables from streams of source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from milepost.domains import Sources
from milepost.plans.gold import read_tables
from milepost.plans.merges import extend_dimension
from milepost.plans.resumable import (
    append_split,
    create_fact_with_lineage,
    split_and_assign_keys,
)
from milepost.sinks.store import TableStore, Transaction
from milepost.star.facts import resolve_keys
from milepost.star.schema import Dimension, Fact
from milepost.streaming.batches import stream_into_store


def stream_dimension(
    stream_df: DataFrame,
    store: TableStore,
    dimension: Dimension,
    interval: str | None = None,
) -> StreamingQuery:
    """Assign the next surrogate key to each new dimension member. Existing keys never change."""

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        extend_dimension(txn, dimension, batch)

    attributes_df = stream_df.select(*(field.source for field in dimension.attributes))
    return stream_into_store(
        attributes_df, store, dimension.name, apply_batch, interval
    )


def stream_fact(
    stream_df: DataFrame,
    store: TableStore,
    fact: Fact,
    parents: Sources | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append facts with keys from the stored dimensions, quarantining rows that don't resolve.

    A fact that inherits attributes from a parent requires that domain's rows in ``parents``.
    """

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        create_fact_with_lineage(txn, fact)
        dimensions = read_tables(txn, fact.dimensions)
        resolved = resolve_keys(fact, {fact.domain: batch}, dimensions, parents)
        append_split(
            txn, fact, *split_and_assign_keys(fact, resolved, txn.next_key(fact.name))
        )

    return stream_into_store(stream_df, store, fact.name, apply_batch, interval)
