"""Diff two gold releases whose surrogate keys were assigned independently.

Dimension members are compared by their attributes, and fact rows by their measures and referenced
members. Duplicates count: a row that appeared twice before and five times now is three additions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.frames import stack
from milepost.operators.joins import is_broadcastable, join_null_safe, skew_safe_join
from milepost.runtime.scratch import scratch_scope, stage
from milepost.runtime.threads import map_concurrently
from milepost.sinks.store import TableStore, Transaction
from milepost.star.facts import Tables
from milepost.star.model import DATE, DIMENSIONS, TABLES
from milepost.star.schema import Dimension, Fact, Table

SUMMARY_TABLE = "release_summary"


def changes_table_name(table: Table) -> str:
    """Return the name of the table of added and removed rows and their counts. A fact's foreign
    keys are those of the new release, or the negated old key for a removed member.
    """
    return f"{table.name}_changes"


def key_map_table_name(dimension: Dimension) -> str:
    """Return the name of the table mapping ``old_key`` to ``new_key`` (null if removed)."""
    return f"{dimension.name}_keys"


def compare_releases(old: Tables, new: Tables, diff_store: TableStore) -> DataFrame:
    """Write the differences to ``diff_store`` and return their totals by table and month."""
    spark = diff_store.spark
    with scratch_scope(spark), diff_store.transaction() as txn:

        def union_releases(table: Table) -> DataFrame:
            releases = {False: old[table.name], True: new[table.name]}
            return stack(
                df.select(*table.columns, F.lit(is_new).alias("is_new"))
                for is_new, df in releases.items()
            )

        member_dfs = map_concurrently(
            spark,
            lambda dim: _assign_member_identities(dim, union_releases(dim)),
            DIMENSIONS,
        )
        members = dict(zip(DIMENSIONS, member_dfs, strict=True))

        def compare_table(table: Table) -> DataFrame:
            if isinstance(table, Fact):
                return _compare_facts(txn, table, union_releases(table), members)
            return _compare_members(txn, table, members[table])

        txn.replace(
            SUMMARY_TABLE, stack(map_concurrently(spark, compare_table, TABLES))
        )
        txn.commit()
    return diff_store.read(SUMMARY_TABLE)


def _assign_member_identities(dimension: Dimension, members: DataFrame) -> DataFrame:
    """Assign the same ``identity`` to members with identical attributes across both releases."""
    attribute_window = Window.partitionBy(*dimension.columns[1:])
    key = F.col(dimension.key)
    new_key = F.min(F.when(F.col("is_new"), key)).over(attribute_window)
    identity = F.coalesce(new_key, -F.min(key).over(attribute_window))
    return stage(members.withColumns({"new_key": new_key, "identity": identity}))


def _compare_members(
    txn: Transaction, dimension: Dimension, members: DataFrame
) -> DataFrame:
    key_map = members.filter("NOT is_new").select(
        F.col(dimension.key).alias("old_key"), "new_key"
    )
    txn.replace(key_map_table_name(dimension), key_map)
    flagged = members.withColumn(
        "moved", F.expr(f"NOT is_new AND {dimension.key} != new_key")
    )
    counts = _count_by_content(txn, dimension, flagged, dimension.columns[1:])
    return _compute_monthly_totals(
        dimension, counts.withColumn("mes_ano", F.lit(None).cast("int"))
    )


def _compare_facts(
    txn: Transaction,
    fact: Fact,
    combined: DataFrame,
    members: dict[Dimension, DataFrame],
) -> DataFrame:
    def remap_foreign_keys(is_new: bool) -> DataFrame:
        in_release = F.col("is_new") == is_new
        df = release_facts = combined.filter(in_release)
        for dimension in fact.dimensions:
            key = dimension.key
            month_columns = ["mes_ano"] * (dimension is DATE)
            lookup = (
                members[dimension]
                .filter(in_release)
                .select(key, "identity", *month_columns)
            )
            identity = F.col("identity")
            if is_new and not month_columns and not is_broadcastable(lookup):
                lookup = _find_keys_to_remap(release_facts, lookup, key)
                identity = F.when(F.col("is_irregular"), identity).otherwise(F.col(key))
            df = skew_safe_join(df, lookup, [key], keys_from=release_facts)
            df = df.withColumn(key, identity).drop("identity", "is_irregular")
        return df.withColumn("moved", F.lit(False))

    remapped = stack(map(remap_foreign_keys, (False, True)))
    return _compute_monthly_totals(
        fact, _count_by_content(txn, fact, remapped, ["mes_ano", *fact.columns[1:]])
    )


def _find_keys_to_remap(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Find the foreign keys in use that differ from their ``identity`` or match multiple members.

    A valid new release has none, which avoids shuffling its facts to join a large dimension.
    """
    used_keys = join_null_safe(facts.select(key).distinct(), lookup, [key], "left")
    is_irregular = F.expr(
        f"NOT identity <=> {key} OR count(*) OVER (PARTITION BY {key}) > 1"
    )
    return stage(
        used_keys.withColumn("is_irregular", is_irregular).filter("is_irregular")
    )


def _count_by_content(
    txn: Transaction, table: Table, df: DataFrame, columns: list[str]
) -> DataFrame:
    """Count each distinct row in both releases and write the differences to the changes table.

    Unchanged rows only contribute to monthly totals, so their other ``columns`` are set to null.
    """
    aggregated = df.groupBy(columns).agg(
        F.expr("count_if(NOT is_new) AS old_rows"),
        F.expr("count_if(is_new) AS new_rows"),
        F.expr("least(count_if(moved), 1) AS rekeyed_rows"),
    )
    has_changed = F.col("old_rows") != F.col("new_rows")
    masked_columns = {
        name: F.when(has_changed, F.col(name)) for name in columns if name != "mes_ano"
    }
    counts = stage(
        aggregated.withColumns(masked_columns), compact=isinstance(table, Fact)
    ).selectExpr(
        "*",
        "greatest(new_rows - old_rows, 0) AS added_rows",
        "greatest(old_rows - new_rows, 0) AS removed_rows",
    )
    changed = counts.filter(has_changed)
    txn.replace(
        changes_table_name(table),
        changed.select(*columns, "added_rows", "removed_rows"),
    )
    return counts


def _compute_monthly_totals(table: Table, counts: DataFrame) -> DataFrame:
    metrics = ("old_rows", "new_rows", "added_rows", "removed_rows", "rekeyed_rows")
    by_month = counts.groupBy(F.lit(table.name).alias("table_name"), "mes_ano")
    return by_month.agg(*(F.sum(name).alias(name) for name in metrics))
