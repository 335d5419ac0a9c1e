"""Tests for the shuffle, write and memory costs of loads. All data is synthetic."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from milepost.domains import Domain
from milepost.operators.frames import create_local_dataframe
from milepost.plans import releases
from milepost.quality.keys import audit_keys
from milepost.star.model import LOCALITY, TABLES, VEHICLE_FACT, VICTIM_FACT
from tests.builders import FIRST, collect_sorted_tuples


@contextmanager
def costs(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the block's total shuffle and output metrics.

    In a long session, Spark evicts skipped stages from the status store first, then the oldest.
    As long as the marker stage run at the start of the block is retained, any missing stage must
    have been skipped and can be ignored.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        spark.range(0, 1, numPartitions=1).collect()
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    marker_stage_id, *stage_ids = sorted(
        {stage_id for job in jobs for stage_id in job.stageIds}
    )
    for stage_id in stage_ids:
        try:
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError:
            if tracker.getStageInfo(marker_stage_id) and not tracker.getStageInfo(
                stage_id
            ):
                continue
            raise
        metrics.update(
            shuffled_rows=stage.shuffleWriteRecords(),
            written_rows=stage.outputRecords(),
            written_bytes=stage.outputBytes(),
        )


def generate_domain_df(
    spark: SparkSession, domain: Domain, num_rows: int, **column_exprs: str
) -> DataFrame:
    """Generate domain rows from SQL expressions over ``id``; unspecified data columns are null."""
    lineage_exprs = {
        "source_relative_path": "'many.csv'",
        "reference_date": f"'{FIRST}'",
    }
    columns = dict.fromkeys(domain.columns, "NULL") | lineage_exprs | column_exprs
    select_exprs = (f"string({expr}) AS {name}" for name, expr in columns.items())
    return spark.range(0, num_rows, numPartitions=2).selectExpr(
        "id + 100 AS row_id", *select_exprs
    )


def test_key_audit_avoids_shuffling_every_fact_row(spark):
    fact, members_df = VICTIM_FACT, spark.range(3)
    tables = {
        d.name: members_df.selectExpr(f"id AS {d.key}", "id localidade")
        for d in fact.dimensions
    }
    edge_case_keys = f"-1, -1, 63, 64, NULL, NULL, {2**63 - 1}, {2**63 - 1}, {-(2**63)}"
    keys_df = spark.range(-50_000, 50_000).union(
        spark.sql(f"SELECT explode(array({edge_case_keys}))")
    )
    tables[fact.name] = keys_df.selectExpr(
        f"id AS {fact.key}",
        "if(id = 63, 3, 0) pk_tempo",
        "NULL pk_localidade",
        "2 pk_vitima",
    )
    with costs(spark) as metrics:
        violations = collect_sorted_tuples(
            audit_keys(tables, [*fact.dimensions, fact]).filter("violations > 0")
        )
    assert violations == [
        (fact.name, fact.key, "primary_key", 7),
        (fact.name, "pk_tempo", "foreign_key", 2),
    ]
    assert 0 < metrics["shuffled_rows"] < 2_000


def make_gold_tables(
    spark: SparkSession, localities: list[tuple], victims_df: DataFrame
) -> dict[str, DataFrame]:
    """Build gold tables from (key, name) locality pairs and victims with ``id`` and ``place`` columns."""
    tables = {
        table.name: create_local_dataframe(spark, [], table.schema) for table in TABLES
    }
    locality_rows = [
        (*locality, *[None] * (len(LOCALITY.columns) - 2)) for locality in localities
    ]
    fact_df = victims_df.selectExpr(
        "id", "xxhash64(id)", "1", "int(place)", "1", "true", "true"
    )
    return tables | {
        LOCALITY.name: create_local_dataframe(spark, locality_rows, LOCALITY.schema),
        VICTIM_FACT.name: fact_df.toDF(*VICTIM_FACT.columns),
    }


def test_release_comparison_does_not_write_unchanged_data(spark, store):
    tables = make_gold_tables(
        spark, [(1, "a")], spark.range(100_000).selectExpr("id", "1 AS place")
    )
    with costs(spark) as metrics:
        summary_df = releases.compare_releases(tables, tables, store)
    assert collect_sorted_tuples(summary_df)[-1] == (
        VICTIM_FACT.name,
        None,
        100_000,
        100_000,
        0,
        0,
        0,
    )
    assert 0 < metrics["written_bytes"] < 200_000


def test_large_release_comparison_handles_duplicate_and_missing_members(
    spark, store, as_if_large
):
    victims_df = create_local_dataframe(
        spark, enumerate([1, 2, 3, 9, None]), "id bigint, place int"
    )
    old_tables = make_gold_tables(
        spark, [(1, "a"), (2, "a"), (3, "b"), (9, "c")], victims_df
    )
    new_tables = make_gold_tables(
        spark, [(1, "a"), (2, "a"), (3, "b"), (3, "b")], victims_df
    )
    releases.compare_releases(old_tables, new_tables, store)
    changes_df = store.read(releases.changes_table_name(VICTIM_FACT))
    actual = collect_sorted_tuples(
        changes_df, "pk_localidade", "added_rows", "removed_rows"
    )
    assert actual == [(-9, 0, 1), (3, 1, 0), (None, 1, 0)]


def test_integer_encoding_is_compact_and_lossless(spark, store):
    edge_cases = [(-(2**63), 2**31 - 1), (2**63 - 1, -(2**31)), (None, None)]
    edge_cases_df = create_local_dataframe(
        spark, edge_cases, "id bigint, n int"
    ).coalesce(1)
    with costs(spark) as metrics, store.transaction() as txn:
        txn.replace(
            "t", spark.range(100_000).selectExpr("id", "0 AS n").union(edge_cases_df)
        )
        txn.commit()
    assert collect_sorted_tuples(store.read("t").filter("NOT n <=> 0")) == edge_cases
    assert 0 < metrics["written_bytes"] < 100_000
