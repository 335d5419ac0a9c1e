"""Dry runs of the gold jobs on a folder of concatenated deliveries.

Each runs a job against a new store in scratch space and returns the resulting contents, to
show what the job would do with these deliveries without touching a real warehouse.
"""

from __future__ import annotations

import contextlib
import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.domains import ACCIDENTS, LOCALITIES, VICTIMS, Sources, cast_columns
from milepost.operators.frames import stack
from milepost.operators.packed import pack_datasets
from milepost.plans import gold, merges
from milepost.plans.releases import compare_releases
from milepost.plans.resumable import load_by_delivery
from milepost.profiling.values import ValueCounts, count_rows_where
from milepost.runtime.scratch import stage
from milepost.runtime.threads import map_concurrently
from milepost.sinks.store import Snapshot, TableStore, open_store
from milepost.sources.deliveries import (
    INITIAL_LOAD_END,
    delivered,
    list_delivery_dates,
    read_domain,
    read_domains,
)
from milepost.star.facts import Tables, build_star
from milepost.star.model import ACCIDENT_FACT, FACTS, LOCALITY, TABLES
from milepost.star.schema import Table


class _SimulatedFailure(Exception):
    """Raised to interrupt a load deliberately and exercise its restart."""


def read_fact_keys(snapshot: Snapshot) -> DataFrame:
    """Read the keys of all stored fact rows; ``pk_detalhe`` is the fact-specific dimension key."""
    return stack(
        snapshot.read(fact.name)
        .select(F.lit(fact.name), fact.key, "num_acidente", *fact.foreign_keys)
        .toDF(
            "table_name",
            "pk_fato",
            "num_acidente",
            "pk_tempo",
            "pk_localidade",
            "pk_detalhe",
        )
        for fact in FACTS
    )


def gold_full_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = INITIAL_LOAD_END
) -> DataFrame:
    """Refresh all gold tables from the deliveries before ``cutoff``, then from all deliveries."""
    sources = read_domains(spark, data_dir)
    return _refresh_twice(open_store(spark), gold.refresh_all, TABLES, sources, cutoff)


def gold_facts_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = INITIAL_LOAD_END
) -> DataFrame:
    """Refresh facts up to ``cutoff``, then from all deliveries, with dimensions as of the cutoff."""
    sources = read_domains(spark, data_dir)
    store = open_store(spark)
    gold.seed_dimensions(store, delivered(sources, before=cutoff))
    return _refresh_twice(store, gold.refresh_facts, FACTS, sources, cutoff)


def gold_facts_append(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[str] = ("20220701", INITIAL_LOAD_END),
) -> DataFrame:
    """Append deliveries in batches split at ``cutoffs``, with dimensions as of the last cutoff."""
    sources = read_domains(spark, data_dir)
    store = open_store(spark)
    gold.seed_dimensions(store, delivered(sources, before=cutoffs[-1]))
    for since, before in itertools.pairwise([None, *cutoffs, None]):
        gold.append_deliveries(store, sources, since, before)
    return read_fact_keys(store.snapshot())


def gold_release_diff(
    spark: SparkSession, data_dir: str, cutoff: str = INITIAL_LOAD_END
) -> DataFrame:
    """Diff gold as of ``cutoff`` against a full refresh, building both without validation."""
    sources = read_domains(spark, data_dir)

    def build_release(before: str | None) -> Tables:
        star = build_star(FACTS, delivered(sources, before=before))
        with open_store(spark).transaction() as txn:
            map_concurrently(
                spark, lambda table: txn.replace(table.name, star[table.name]), TABLES
            )
            txn.commit()
        return gold.read_tables(txn)

    return compare_releases(
        *map_concurrently(spark, build_release, [cutoff, None]), open_store(spark)
    )


def gold_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accident facts by delivery, fail midway between a write and its commit, then resume."""
    sources = read_domains(spark, data_dir, ACCIDENTS, LOCALITIES)
    store = open_store(spark)
    gold.seed_dimensions(store, sources, ACCIDENT_FACT.dimensions)
    deliveries = list_delivery_dates(sources[ACCIDENTS.name])

    def fail_at_midpoint(delivery: str) -> None:
        if delivery == deliveries[(len(deliveries) - 1) // 2]:
            raise _SimulatedFailure

    with contextlib.suppress(_SimulatedFailure):
        load_by_delivery(store, ACCIDENT_FACT, sources, before_commit=fail_at_midpoint)
    reopened_store = open_store(spark, store.root)
    load_by_delivery(reopened_store, ACCIDENT_FACT, sources)
    return reopened_store.read(ACCIDENT_FACT.name)


def accident_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert accidents in yearly batches, keeping only the latest version of each."""
    store = open_store(spark)
    accidents = read_domain(spark, data_dir, ACCIDENTS)
    merges.merge_by_year(
        store, accidents, lambda txn, batch, _: merges.upsert_accidents(txn, batch)
    )
    return store.read(merges.CURRENT_ACCIDENTS).drop("source_order")


def delivery_withdrawal(
    spark: SparkSession, data_dir: str, delivery: str | None = None
) -> DataFrame:
    """Merge all accidents, withdraw a delivery, and label each accident kept, restored or deleted.

    ``delivery`` defaults to the second most recent delivery, if there is one.
    """
    store = open_store(spark)
    accidents = read_domain(spark, data_dir, ACCIDENTS)
    with store.transaction() as txn:
        merges.upsert_accidents(txn, accidents)
        txn.commit()
        before = txn.read(merges.CURRENT_ACCIDENTS).select("num_acidente", "row_id")
        for delivery_date in (
            list_delivery_dates(accidents)[-2:-1] if delivery is None else [delivery]
        ):
            merges.withdraw_delivery(txn, accidents, delivery_date)
            txn.commit()
    after = store.read(merges.CURRENT_ACCIDENTS)
    joined = before.withColumnRenamed("row_id", "old_row_id").join(
        after, "num_acidente", "left"
    )
    return joined.selectExpr(
        "num_acidente",
        "if(row_id IS NULL, 'deleted', if(row_id = old_row_id, 'kept', 'restored')) AS outcome",
        "* EXCEPT (num_acidente, source_order)",
    )


def victim_replace_by_accident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge victims in yearly batches, replacing the earlier rows of each redelivered accident."""
    store = open_store(spark)
    victims = read_domain(spark, data_dir, VICTIMS).select(
        "row_id",
        "num_acidente",
        "reference_date",
        "tp_envolvido",
        "gravidade_lesao",
        *cast_columns("qtde_envolvidos", "qtde_obitos"),
    )
    merges.merge_by_year(
        store, victims, lambda txn, batch, _: merges.replace_victims(txn, batch)
    )
    return store.read(merges.CURRENT_VICTIMS).drop("source_order")


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the locality dimension in yearly batches, preserving existing surrogate keys."""
    store = open_store(spark)
    localities = read_domain(spark, data_dir, LOCALITIES)
    merges.merge_by_year(
        store,
        localities,
        lambda txn, batch, year: merges.extend_dimension(txn, LOCALITY, batch, year),
    )
    return store.read(LOCALITY.name)


def _key_checksum_sql(table: Table) -> str:
    keys = (name for name in table.columns if name.startswith("pk_"))
    return " + ".join(f"coalesce(sum({key}), 0)" for key in keys)


def _refresh_twice(
    store: TableStore,
    refresh_fn: Callable[[TableStore, Sources], gold.LoadReport],
    tables: Sequence[Table],
    sources: Sources,
    cutoff: str,
) -> DataFrame:
    """Refresh twice; report build metrics, stored row count and key checksum per run and table."""
    summaries = []
    for run_no, inputs in enumerate(
        [delivered(sources, before=cutoff), sources], start=1
    ):
        report = refresh_fn(store, inputs)
        snapshot = store.snapshot()
        for table in tables:
            summaries.append(
                snapshot.read(table.name).selectExpr(
                    f"{run_no} AS run_no",
                    f"'{table.name}' AS table_name",
                    f"{report.built_rows[table.name]}L AS built_rows",
                    f"{report.null_key_rows.get(table.name, 0)}L AS null_key_rows",
                    f"{report.published} AS published",
                    "count(*) AS stored_rows",
                    f"{_key_checksum_sql(table)} AS key_sum",
                )
            )
    return stack(summaries)
