from __future__ import annotations

import pytest

from milepost.domains import ACCIDENTS, VICTIMS
from milepost.plans import merges
from milepost.plans.gold import append_deliveries
from milepost.plans.ingest import Ingestion
from milepost.sources.deliveries import delivered
from milepost.sources.silver import read_silver_sources
from milepost.star.model import DATE, DIMENSIONS, VEHICLE_TYPE
from tests.builders import (
    make_domain_df,
    make_example_sources,
    collect_sorted_tuples,
    write_files,
)


def merge(store, how, *args):
    with store.transaction() as txn:
        how(txn, *args)
        txn.commit()


def make_batch(spark, domain, delivery, *rows):
    columns = ("row_id", "num_acidente", "qtde_obitos")
    return make_domain_df(
        spark,
        domain,
        [dict(zip(columns, row), reference_date=delivery) for row in rows],
    )


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_upsert_keeps_latest_accident_regardless_of_batch_order(spark, store, order):
    batches = [
        make_batch(
            spark, ACCIDENTS, "2021", (1, "7", "1"), (2, "007", "2"), (3, None, "3")
        ),
        make_batch(
            spark, ACCIDENTS, "2022", (4, "7", "4"), (5, "7", None), (6, None, "6")
        ),
    ]
    for batch_index in order:
        merge(store, merges.upsert_accidents, batches[batch_index])
    merged_df = store.read(merges.CURRENT_ACCIDENTS)
    assert collect_sorted_tuples(
        merged_df, "num_acidente", "row_id", "qtde_obitos", "first_delivery"
    ) == [
        ("007", 2, 2, "2021"),
        ("7", 5, None, "2021"),
    ]
    assert collect_sorted_tuples(
        store.read(merges.null_key_table_name(merges.CURRENT_ACCIDENTS)), "row_id"
    ) == [(3,), (6,)]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_redelivered_victims_replace_earlier_rows_for_same_accident(
    spark, store, order
):
    batches = [
        make_batch(spark, VICTIMS, "2021", (1, "7"), (2, "7"), (3, "7"), (4, "8")),
        make_batch(spark, VICTIMS, "2022", (5, "7"), (6, "7"), (7, None)),
    ]
    for batch_index in order:
        merge(store, merges.replace_victims, batches[batch_index])
    assert collect_sorted_tuples(store.read(merges.CURRENT_VICTIMS), "row_id") == [
        (4,),
        (5,),
        (6,),
    ]
    assert collect_sorted_tuples(
        store.read(merges.null_key_table_name(merges.CURRENT_VICTIMS)), "row_id"
    ) == [(7,)]


def test_new_members_get_higher_surrogate_keys_regardless_of_sort_order(spark, store):
    for dates in (
        ["2023-05-01", None],
        ["2023-01-02", "2023-05-01", "unreadable", "2023-01-01"],
    ):
        accidents_df = make_domain_df(
            spark, ACCIDENTS, [{"data_acidente": date} for date in dates]
        )
        merge(store, merges.extend_dimension, DATE, accidents_df)
    members = collect_sorted_tuples(
        store.read(DATE.name), "pk_tempo", "mes_ano", "dia_semana"
    )
    assert members == [
        (1, 202305, "Monday"),
        (2, None, None),
        (3, 202301, "Sunday"),
        (4, 202301, "Monday"),
    ]


def test_extend_dimensions_inserts_new_members_and_skips_overlong_values(spark, store):
    merges.extend_dimensions(store, make_example_sources(spark))
    before = store.snapshot()
    new_vehicles = [
        {"num_acidente": "1", "tipo_veiculo": name} for name in ("A", "x" * 101)
    ]
    merges.extend_dimensions(
        store, make_example_sources(spark, tipo_veiculo=new_vehicles)
    )

    after = store.snapshot()
    assert [n for n in after.tables if after.tables[n] != before.tables[n]] == [
        VEHICLE_TYPE.name
    ]
    existing_members = collect_sorted_tuples(before.read(VEHICLE_TYPE.name))
    assert collect_sorted_tuples(after.read(VEHICLE_TYPE.name)) == [
        *existing_members,
        (4, "A", None),
    ]
    assert all(
        after.read(dimension.name).columns == dimension.columns
        for dimension in DIMENSIONS
    )
    assert append_deliveries(
        store, make_example_sources(spark, tipo_veiculo=new_vehicles[:1])
    ).published


def test_accidents_and_victims_are_merged_in_one_commit(spark, store):
    merges.merge_current(store, make_example_sources(spark))
    snapshot = store.snapshot()
    assert snapshot.version == 1
    assert collect_sorted_tuples(snapshot.read(merges.CURRENT_ACCIDENTS), "row_id") == [
        (2,),
        (3,),
        (4,),
    ]
    assert snapshot.read(merges.CURRENT_VICTIMS).count() == 4


def test_upsert_handles_added_and_removed_source_files(spark, store, tmp_path):
    def ingest_and_upsert(run_name, lines_by_delivery, since):
        folders = (
            str(tmp_path / run_name / layer) for layer in ("raw", "silver", "metadata")
        )
        ingestion = Ingestion(spark, *folders)
        header = "num_acidente;qtde_obitos"
        files = {
            f"{ACCIDENTS.feed}_{delivery}.csv": [header, *lines]
            for delivery, lines in lines_by_delivery.items()
        }
        write_files(tmp_path / run_name / "raw", files)
        ingestion.run()
        sources = read_silver_sources(spark, ingestion.silver_dir, allow_absent=True)
        merge(store, merges.upsert_accidents, delivered(sources, since)[ACCIDENTS.name])

    ingest_and_upsert("before", {1: ["1;0"], 2: ["2;0"], 3: ["7;0", ";9"]}, since="1")
    ingest_and_upsert("after", {3: ["7;0", ";9"], 4: ["7;5"]}, since="3")
    assert collect_sorted_tuples(
        store.read(merges.CURRENT_ACCIDENTS), "qtde_obitos"
    ) == [(0,), (0,), (5,)]
    assert store.read(merges.null_key_table_name(merges.CURRENT_ACCIDENTS)).count() == 1


@pytest.mark.parametrize(
    "how, domain, table",
    [
        (merges.upsert_accidents, ACCIDENTS, merges.CURRENT_ACCIDENTS),
        (merges.replace_victims, VICTIMS, merges.CURRENT_VICTIMS),
    ],
)
def test_merge_does_not_rewrite_folders_without_matching_keys(
    spark, store, how, domain, table
):
    merge(store, how, make_batch(spark, domain, "2021", (1, "1")))
    (unaffected_folder,) = store.snapshot().tables[table].folders
    merge(store, how, make_batch(spark, domain, "2022", (2, "2"), (3, "3")))
    merge(store, how, make_batch(spark, domain, "2023", (4, "3")))
    table_metadata = store.snapshot().tables[table]
    assert unaffected_folder in table_metadata.folders and table_metadata.row_count == 3
    assert collect_sorted_tuples(store.read(table), "row_id") == [(1,), (2,), (4,)]


def test_withdrawal_restores_latest_non_withdrawn_version(spark, store):
    accidents_df = (
        make_batch(spark, ACCIDENTS, "1", (1, "a"))
        .union(
            make_batch(spark, ACCIDENTS, "2", (2, "a"), (3, "b"), (4, "c"), (5, None))
        )
        .union(make_batch(spark, ACCIDENTS, "3", (6, "a")))
        .union(make_batch(spark, ACCIDENTS, "4", (7, "c"), (8, None)))
    )
    merge(store, merges.upsert_accidents, accidents_df)
    for delivery in "223":
        merge(store, merges.withdraw_delivery, accidents_df, delivery)
    merged_df = store.read(merges.CURRENT_ACCIDENTS)
    assert collect_sorted_tuples(merged_df, "row_id", "first_delivery") == [
        (1, "1"),
        (7, "4"),
    ]
    assert collect_sorted_tuples(
        store.read(merges.null_key_table_name(merges.CURRENT_ACCIDENTS)), "row_id"
    ) == [(8,)]
