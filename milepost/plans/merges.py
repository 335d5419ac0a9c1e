"""Idempotent merges of a batch into a stored table.

Each merge runs inside a transaction, so the previous table version stays readable until the commit.
Only the folders that contain one of the batch's accident numbers are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.domains import ACCIDENT_COUNTS, ACCIDENTS, VICTIMS, Sources, cast_columns
from milepost.operators.dedup import last_per_key
from milepost.operators.frames import stack
from milepost.operators.joins import join_null_safe, skew_safe_join
from milepost.quality.limits import broken_limits
from milepost.runtime.scratch import scratch_scope, stage
from milepost.runtime.threads import map_concurrently, run_concurrently
from milepost.sinks.store import TableStore, Transaction
from milepost.sources.deliveries import iter_yearly_batches
from milepost.star.dimensions import assign_keys, distinct_members
from milepost.star.model import DIMENSIONS
from milepost.star.schema import Dimension

CURRENT_ACCIDENTS = "current_accidents"
CURRENT_VICTIMS = "current_victims"

# Key in the transaction's marks that lists the deliveries withdrawn from the merged accidents.
WITHDRAWN_DELIVERIES = "withdrawn_deliveries"

_MERGE_KEYS = ["num_acidente"]


def null_key_table_name(table: str) -> str:
    """Return the name of the table for rows left unmerged because their accident number is null."""
    return f"{table}_unnumbered"


def upsert_accidents(changes: Transaction, batch: DataFrame) -> None:
    """Upsert by accident number, keeping the last row in source order regardless of merge order."""
    batch = _with_source_order(batch)
    incoming = _versions(batch)
    _merge_batch(
        changes,
        CURRENT_ACCIDENTS,
        batch,
        incoming,
        lambda existing: _get_latest_versions(stack([existing, incoming])),
    )


def withdraw_delivery(
    changes: Transaction, accidents: DataFrame, delivery: str
) -> None:
    """Roll back ``delivery`` from the merged accidents, as if it had never been merged.

    ``accidents`` must contain all rows merged so far and is used to restore superseded versions.
    Only that delivery's accident numbers are recomputed, and earlier withdrawals remain in effect.
    """
    withdrawn = changes.marks[WITHDRAWN_DELIVERIES] = sorted(
        {delivery, *changes.marks.get(WITHDRAWN_DELIVERIES, [])}
    )
    versions = _versions(_with_source_order(accidents))
    delivery_date = F.col("reference_date")

    def restore_versions(existing: DataFrame) -> DataFrame:
        remaining = versions.filter(~delivery_date.isin(withdrawn))
        return _get_latest_versions(
            skew_safe_join(
                remaining, stage(existing.select(_MERGE_KEYS)), _MERGE_KEYS, "left_semi"
            )
        )

    _rewrite_affected_rows(
        changes,
        CURRENT_ACCIDENTS,
        versions.filter(delivery_date == delivery),
        restore_versions,
    )
    null_key_table = null_key_table_name(CURRENT_ACCIDENTS)
    changes.replace(
        null_key_table, changes.read(null_key_table).filter(delivery_date != delivery)
    )


def replace_victims(changes: Transaction, batch: DataFrame) -> None:
    """Keep each accident's victim rows from the latest delivery that has any.

    Victims have no natural key, so a redelivered accident's rows replace all its earlier ones. A
    batch must contain complete deliveries; merging a delivery again overwrites its existing rows.
    """
    batch = _with_source_order(batch)
    incoming = batch.filter(F.col("num_acidente").isNotNull())

    def keep_latest_delivery(existing: DataFrame) -> DataFrame:
        combined = stack([existing, incoming.withColumn("is_new", F.lit(True))])
        latest = combined.groupBy(_MERGE_KEYS).agg(
            F.expr("max((reference_date, is_new)) AS last")
        )
        latest_keys = latest.select(*_MERGE_KEYS, "last.*")
        return skew_safe_join(
            combined, latest_keys, latest_keys.columns, "left_semi"
        ).drop("is_new")

    _merge_batch(changes, CURRENT_VICTIMS, batch, incoming, keep_latest_delivery)


def extend_dimension(
    changes: Transaction,
    dimension: Dimension,
    batch: DataFrame,
    added_in: str | None = None,
) -> None:
    """Append the batch's new members, with surrogate keys continuing from the current maximum.

    Existing keys never change. If given, ``added_in`` records which batch added each member.
    """
    new_members = distinct_members(dimension, batch)
    if changes.has(dimension.name):
        existing = changes.read(dimension.name).select(*new_members.columns)
        new_members = join_null_safe(
            new_members, existing, new_members.columns, "left_anti"
        )
    keyed_members = assign_keys(
        dimension, new_members, changes.next_key(dimension.name)
    )
    if added_in is not None:
        keyed_members = keyed_members.withColumn("added_in", F.lit(added_in))
    changes.append(dimension.name, keyed_members, dimension.key)


def extend_dimensions(store: TableStore, sources: Sources) -> None:
    """Add new members to all five dimensions in one commit, ahead of a fact load.

    Rows that violate a column limit create no members, so the fact load will still fail on them.
    """
    with scratch_scope(store.spark), store.transaction() as changes:

        def extend(dimension: Dimension) -> None:
            within_limits = broken_limits(dimension.domain, [dimension]) == ""
            extend_dimension(
                changes, dimension, sources[dimension.domain].filter(within_limits)
            )

        map_concurrently(store.spark, extend, DIMENSIONS)
        changes.commit()


def merge_current(store: TableStore, sources: Sources) -> None:
    """Merge a batch's accidents and victims in one commit."""
    with scratch_scope(store.spark), store.transaction() as changes:
        run_concurrently(
            store.spark,
            lambda: upsert_accidents(changes, sources[ACCIDENTS.name]),
            lambda: replace_victims(changes, sources[VICTIMS.name]),
        )
        changes.commit()


def merge_by_year(
    store: TableStore,
    df: DataFrame,
    merge_fn: Callable[[Transaction, DataFrame, str], None],
) -> None:
    """Call ``merge_fn`` with each year of deliveries, oldest first, and commit after each.

    If ``df`` is empty, ``merge_fn`` is still called once so that its target tables are created.
    """
    for year, batch in list(iter_yearly_batches(df)) or [("", df)]:
        with scratch_scope(store.spark), store.transaction() as changes:
            merge_fn(changes, batch, year)
            changes.commit()


def _with_source_order(df: DataFrame) -> DataFrame:
    """Add ``source_order``, derived from ``row_id``, if the column is missing.

    Stored rows need an ordering that is comparable across batches, which silver row IDs are not.
    """
    if "source_order" in df.columns:
        return df
    return df.withColumn("source_order", F.expr("struct('' AS path, row_id AS line)"))


def _versions(accidents: DataFrame) -> DataFrame:
    return accidents.filter(F.col("num_acidente").isNotNull()).select(
        "num_acidente",
        "row_id",
        "reference_date",
        "chv_localidade",
        *cast_columns("data_acidente", *ACCIDENT_COUNTS),
        F.col("reference_date").alias("first_delivery"),
        "source_order",
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    earliest_delivery = F.min("first_delivery").alias("earliest")
    latest = last_per_key(versions, _MERGE_KEYS, "source_order", earliest_delivery)
    return latest.withColumn("first_delivery", F.col("earliest")).drop("earliest")


def _merge_batch(
    changes: Transaction,
    table: str,
    batch: DataFrame,
    incoming: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    changes.create_if_absent(table, incoming.schema.toNullable().toDDL())
    null_key_rows = batch.filter(F.col("num_acidente").isNull())
    if changes.has(null_key_table_name(table)):
        existing = changes.read(null_key_table_name(table))
        null_key_rows = null_key_rows.join(existing, "source_order", "left_anti")
    run_concurrently(
        changes.spark,
        lambda: _rewrite_affected_rows(changes, table, incoming, merge_fn),
        lambda: changes.append(null_key_table_name(table), null_key_rows),
    )


def _rewrite_affected_rows(
    changes: Transaction,
    table: str,
    affected: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the stored rows whose merge key is in ``affected`` by applying ``transform``.

    Unaffected rows from the same folders are copied to a separate folder, which keeps stable
    accidents apart from those that are still being corrected.
    """
    if not changes.tables[table].folders:
        changes.append(table, transform(changes.read(table)))
        return
    affected_keys = stage(affected.select(_MERGE_KEYS).distinct())
    existing = changes.take_out(table, changes.folders_with(table, affected_keys))
    changes.append(
        table, skew_safe_join(existing, affected_keys, _MERGE_KEYS, "left_anti")
    )
    changes.append(
        table,
        transform(skew_safe_join(existing, affected_keys, _MERGE_KEYS, "left_semi")),
    )
