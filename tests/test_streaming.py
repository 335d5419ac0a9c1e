from __future__ import annotations

import time
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from milepost.domains import ACCIDENTS, VEHICLES, VICTIMS
from milepost.plans.gold import seed_dimensions
from milepost.plans.ingest import Ingestion
from milepost.plans.resumable import unresolved_table_name
from milepost.sinks.store import Transaction
from milepost.sources.silver import read_silver
from milepost.star.model import VEHICLE_TYPE, VICTIM_FACT
from milepost.streaming import gold, monitors, vehicles, versions
from milepost.streaming.batches import stream_into_store
from milepost.streaming.ingest import start_ingest_stream
from tests.builders import (
    make_arrow_table,
    make_domain_df,
    make_example_sources,
    collect_sorted_tuples,
    write_files,
)


class FileStreamSource:
    """A Parquet input directory for a domain and the streaming DataFrame that reads it."""

    def __init__(self, spark, tmp_path, domain):
        self.domain = domain
        self.folder = tmp_path / domain.name
        self.arrivals = 0
        self.folder.mkdir()
        schema = make_domain_df(spark, domain, []).schema
        self.stream = spark.readStream.schema(schema).parquet(str(self.folder))

    def receive(self, *records):
        self.arrivals += 1
        pq.write_table(
            make_arrow_table(self.domain, records),
            self.folder / f"{self.arrivals}.parquet",
        )


@pytest.mark.parametrize("committed", [False, True])
def test_batch_is_written_exactly_once_when_stream_fails_before_or_after_commit(
    spark, tmp_path, store, monkeypatch, committed
):
    source = FileStreamSource(spark, tmp_path, VEHICLES)
    original_commit = Transaction.commit
    source.receive({"row_id": 1})

    def run_stream():
        query = stream_into_store(
            source.stream,
            store,
            "copy",
            lambda txn, batch_df: txn.append("t", batch_df),
        )
        query.awaitTermination()

    def simulate_crash(txn):
        if committed:
            original_commit(txn)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", simulate_crash)
        run_stream()
    source.receive({"row_id": 2})
    run_stream()
    assert collect_sorted_tuples(store.read("t"), "row_id") == [(1,), (2,)]


def test_landing_files_are_ingested_exactly_once(spark, tmp_path):
    ingestion = Ingestion(
        spark, *(str(tmp_path / name) for name in ("raw", "silver", "metadata"))
    )
    file_batches = [
        {
            "b 1+2/tipo_veiculo_2.csv": ["n;ind_veic_estrangeiro", '"2\n";sim'],
            "plain.csv": ["n", "0"],
        },
        {
            "a/tipo_veiculo_1.csv": ["extra;n", "x;1"],
            "tipo_veiculo_3.csv.tmp": ["n", "3"],
        },
        {"_old/tipo_veiculo_4.csv": ["n", "4"], "_2024.csv": ["n", "0"]},
        {},
    ]
    for files in file_batches:
        write_files(tmp_path / "raw", files)
        start_ingest_stream(ingestion, str(tmp_path / "checkpoint")).awaitTermination()
    columns = ["n", "ind_veic_estrangeiro", "extra", "source_parent_folder", "load_no"]
    assert collect_sorted_tuples(
        read_silver(spark, ingestion.silver_dir, "tipo_veiculo", columns)
    ) == [
        ("1", None, "x", "a", 2),
        ("2\n", "True", None, "b 1+2", 1),
        ("4", None, None, "_old", 3),
    ]


def test_running_ingest_stream_discovers_files_in_hidden_folders(spark, tmp_path):
    ingestion = Ingestion(
        spark, *(str(tmp_path / name) for name in ("raw", "silver", "metadata"))
    )
    (tmp_path / "raw").mkdir()
    query = start_ingest_stream(
        ingestion, str(tmp_path / "checkpoint"), interval="1 second"
    )
    write_files(tmp_path, {"arriving/d_1.csv": ["n", "1"]})
    (tmp_path / "arriving").rename(tmp_path / "raw" / ".hidden")
    deadline = time.monotonic() + 120
    while not (tmp_path / "silver").exists() and time.monotonic() < deadline:
        time.sleep(0.2)
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_tuples(
        read_silver(spark, ingestion.silver_dir, "d", ["n"])
    ) == [("1",)]


def test_dimension_surrogate_keys_are_stable_across_batches(spark, tmp_path, store):
    source = FileStreamSource(spark, tmp_path, VEHICLES)
    for vehicle_types in (["MOTO", ""], ["BICICLETA", "MOTO", None]):
        source.receive(
            *({"tipo_veiculo": vehicle_type} for vehicle_type in vehicle_types)
        )
        gold.stream_dimension(source.stream, store, VEHICLE_TYPE).awaitTermination()
    dimension_rows = collect_sorted_tuples(
        store.read(VEHICLE_TYPE.name), "pk_tipo_veiculo", "tipo_veiculo"
    )
    assert dimension_rows == [(1, "MOTO"), (2, None), (3, "BICICLETA")]


def test_unresolved_rows_leave_no_gaps_in_fact_surrogate_keys(spark, tmp_path, store):
    seed_dimensions(
        store, make_example_sources(spark, vitimas=[{}]), VICTIM_FACT.dimensions
    )
    source = FileStreamSource(spark, tmp_path, VICTIMS)
    for locality_keys in ({5: "L2", 6: "unknown"}, {1: "L1"}):
        source.receive(
            *(
                {"row_id": row_id, "chv_localidade": key}
                for row_id, key in locality_keys.items()
            )
        )
        gold.stream_fact(source.stream, store, VICTIM_FACT).awaitTermination()
    fact_rows = collect_sorted_tuples(
        store.read(VICTIM_FACT.name), "pk_fato_vitima", "row_id", "pk_localidade"
    )
    assert fact_rows == [(1, 5, 2), (2, 5, 3), (3, 1, 1)]
    assert collect_sorted_tuples(
        store.read(unresolved_table_name(VICTIM_FACT)), "row_id", "pk_localidade"
    ) == [(6, None)]


def test_vehicles_match_late_arriving_accidents_and_rematch_to_lowest_row_id(
    spark, tmp_path, store
):
    vehicle_source = FileStreamSource(spark, tmp_path, VEHICLES)
    accident_source = FileStreamSource(spark, tmp_path, ACCIDENTS)

    def process_batch(new_vehicles, new_accidents):
        for source, accident_numbers in (
            (vehicle_source, new_vehicles),
            (accident_source, new_accidents),
        ):
            source.receive(
                *(
                    {"row_id": row_id, "num_acidente": n}
                    for row_id, n in accident_numbers.items()
                )
            )
        vehicles.stream_vehicle_matches(
            vehicle_source.stream, accident_source.stream, store
        ).awaitTermination()
        return collect_sorted_tuples(
            vehicles.read_matched_vehicles(store.snapshot()),
            "row_id",
            "accident_row_id",
        )

    assert process_batch({1: "7", 2: None, 3: "007"}, {50: "7", 60: "8"}) == [
        (1, 50),
        (2, None),
        (3, None),
    ]
    final_matches = process_batch({4: "8"}, {40: "7", 70: "8", 80: None})
    assert final_matches == [(1, 40), (2, 80), (3, None), (4, 60)]


def test_unchanged_records_are_deduplicated_across_restarts(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, ACCIDENTS)
    folders = [str(tmp_path / name) for name in "ab"]
    for fatality_counts in (["2", "2", None], ["2.0", "3", "x"]):
        source.receive(*({"qtde_obitos": count} for count in fatality_counts))
        query = versions.stream_accident_versions(source.stream, *folders)
        query.awaitTermination()
        assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert collect_sorted_tuples(spark.read.parquet(folders[0]), "qtde_obitos") == [
        (2,),
        (3,),
        (None,),
    ]


def test_weekly_totals_include_late_arriving_rows(spark, tmp_path, store):
    source = FileStreamSource(spark, tmp_path, ACCIDENTS)
    localities_df = make_example_sources(spark)["localidade"]
    for accident_dates in (["2023-01-08", "2024-06-01"], ["2023-01-02", None]):
        source.receive(
            *(
                {"data_acidente": d, "chv_localidade": "L1", "qtde_obitos": "2"}
                for d in accident_dates
            )
        )
        monitors.stream_weekly_totals(
            source.stream, localities_df, store
        ).awaitTermination()
    assert collect_sorted_tuples(store.read(monitors.WEEKLY_TOTALS)) == [
        (date(2023, 1, 2), "SP", 2, 0, 4),
        (date(2024, 5, 27), "SP", 1, 0, 2),
        (None, "SP", 1, 0, 2),
    ]


def test_missing_value_alert_clears_when_null_rate_drops(spark, tmp_path, store):
    source = FileStreamSource(spark, tmp_path, ACCIDENTS)
    alert_history = []
    for phases in (["NA", "NOITE"], ["MANHA", "TARDE"]):
        source.receive(*({"fase_dia": phase} for phase in phases))
        monitors.stream_missing_values(
            source.stream, ["fase_dia"], store
        ).awaitTermination()
        alert_history += collect_sorted_tuples(
            store.read(monitors.MISSING_VALUES), "row_count", "null_count", "alert"
        )
    assert alert_history == [(2, 1, True), (4, 1, False)]
