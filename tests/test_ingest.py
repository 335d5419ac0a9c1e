from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest

from milepost.cleaning.rules import CURRENT_FEED_ALIASES
from milepost.functions.paths import LINEAGE_COLUMNS
from milepost.plans.ingest import Ingestion, IngestReport
from milepost.quality.reconciliation import has_row_count_mismatch, reconcile
from milepost.quality.silver import compute_column_counts, compute_file_counts
from milepost.runtime.filesystem import safe_folder_name
from milepost.sources.csv_files import CsvFormat
from milepost.sources.silver import (
    collision_alias,
    read_metadata,
    read_silver,
    list_stored_domains,
)
from tests.builders import collect_sorted_tuples, write_files


@pytest.fixture
def ingestion(spark, tmp_path) -> Ingestion:
    return Ingestion(
        spark, *(str(tmp_path / name) for name in ("raw", "silver", "metadata"))
    )


def write_landing_files(ingestion, files):
    write_files(Path(ingestion.raw_dir), files)


def silver(ingestion, domain, *columns):
    return collect_sorted_tuples(
        read_silver(ingestion.spark, ingestion.silver_dir, domain, columns)
    )


def metadata_row_counts(ingestion):
    metadata_df = read_metadata(ingestion.spark, ingestion.metadata_dir)
    return collect_sorted_tuples(metadata_df, "source_relative_path", "row_count")


def data_files(ingestion, pattern):
    return set(Path(ingestion.silver_dir).glob(f"{pattern}/*.parquet"))


def test_adds_lineage_and_cleans_only_domains_with_rules(ingestion):
    files = {
        "x/vitimas_2023.csv": [
            "ind_motorista;qtde_feridosilesos",
            " sim ;2.5",
            "S;x",
            "a;b;surplus",
        ],
        "y/vitimas_2023.csv": ["qtde_obitos;reference_date", "1;overridden"],
        "Vitimas_DadosAbertos_1.csv": ["ind_motorista", " sim ", "", " sim ", "NA"],
        "plain.csv": ["a", "1"],
    }
    write_landing_files(ingestion, files)

    report = ingestion.run()

    assert report == IngestReport(
        {"Vitimas_DadosAbertos": 3, "vitimas": 3},
        ["plain.csv"],
        {"x/vitimas_2023.csv": 1},
    )
    cleaned_columns = [
        "ind_motorista",
        "qtde_feridosilesos",
        "flag_ferido",
        "flag_obito",
        "reference_date",
    ]
    assert silver(
        ingestion, "vitimas", "source_file_no", "source_line_no", *cleaned_columns
    ) == [
        (1, 2, "True", 2.5, True, False, "2023"),
        (1, 3, None, None, False, False, "2023"),
        (2, 2, None, None, False, True, "2023"),
    ]
    uncleaned_rows = silver(
        ingestion, "Vitimas_DadosAbertos", "ind_motorista", "source_parent_folder"
    )
    assert uncleaned_rows == [(" sim ", "raw"), (" sim ", "raw"), (None, "raw")]

    metadata_docs = [
        json.loads(p.read_text()) for p in Path(ingestion.metadata_dir).rglob("*.json")
    ]
    (second_doc,) = [doc for doc in metadata_docs if doc["source_parent_folder"] == "y"]
    columns = [
        "qtde_obitos",
        "reference_date",
        *LINEAGE_COLUMNS[:4],
        "flag_ferido",
        "flag_obito",
    ]
    assert len(metadata_docs) == 3
    assert (
        second_doc["columns"],
        second_doc["column_count"],
        second_doc["row_count"],
    ) == (columns, 8, 1)
    assert second_doc["loaded_schema"] == dict.fromkeys(columns, "string")

    counts_df = compute_column_counts(
        ingestion.spark, ingestion.silver_dir, ingestion.metadata_dir
    )
    first_file_counts_df = counts_df.filter("source_parent_folder = 'x'")
    assert collect_sorted_tuples(
        first_file_counts_df, "column_name", "row_count", "null_count", "distinct_count"
    ) == [
        ("flag_ferido", 2, 0, 2),
        ("flag_obito", 2, 0, 1),
        ("ind_motorista", 2, 1, 1),
        ("qtde_feridosilesos", 2, 1, 1),
    ]

    assert replace(ingestion, aliases=CURRENT_FEED_ALIASES).run() == report
    assert silver(ingestion, "Vitimas_DadosAbertos", "ind_motorista") == [
        ("True",)
    ] * 2 + [(None,)]


def test_writes_nothing_without_csv_files(ingestion):
    assert ingestion.run() == IngestReport()
    write_landing_files(ingestion, {"notes.txt": ["no data yet"]})
    assert ingestion.run() == IngestReport()
    assert not Path(ingestion.silver_dir).exists()
    with pytest.raises(FileNotFoundError, match="no finished load of d"):
        silver(ingestion, "d")


def test_describe_writes_metadata_without_loading_silver(ingestion):
    write_landing_files(ingestion, {"d_1.csv": ["a", "1", "2;surplus"]})
    assert ingestion.describe().surplus_records == {"d_1.csv": 1}
    assert metadata_row_counts(ingestion) == [("d_1.csv", 1)]
    assert not Path(ingestion.silver_dir).exists()


def test_read_rejects_incomplete_load_and_ignores_stale_temp_directory(ingestion):
    write_landing_files(ingestion, {"d_1.csv": ["a", "1"]})
    ingestion.run()
    for folder in ("d/_temporary", "cut/_temporary", "cut/source_file_key=x"):
        Path(ingestion.silver_dir, folder).mkdir(parents=True)
    assert silver(ingestion, "d", "a") == [("1",)]
    with pytest.raises(FileNotFoundError, match="no finished load"):
        silver(ingestion, "cut")


def test_domain_reload_drops_removed_files_and_preserves_other_domains(
    ingestion, tmp_path
):
    write_landing_files(
        ingestion,
        {"d_1.csv": ["a", "1"], "d_2.csv": ["a", "2"], "other_1.csv": ["a", "3"]},
    )
    ingestion.run()
    unaffected_files = data_files(ingestion, "other/*")

    next_ingestion = replace(
        ingestion, raw_dir=write_files(tmp_path / "later", {"d_2.csv": ["a", "2"]})
    )
    next_ingestion.reload_domain("d", load_no=2)
    assert silver(ingestion, "d", "a", "source_file_no", "load_no") == [("2", 1, 2)]
    assert metadata_row_counts(ingestion) == [("d_2.csv", 1), ("other_1.csv", 1)]
    assert data_files(ingestion, "other/*") == unaffected_files

    next_ingestion.reload_domain("other")
    assert silver(ingestion, "other", "a") == []
    assert metadata_row_counts(ingestion) == [("d_2.csv", 1)]


def test_file_reload_overwrites_only_selected_files_even_when_empty(ingestion):
    write_landing_files(
        ingestion,
        {"x/d_1.csv": ["a", "1"], "y/d_1.csv": ["a", "2"], "z/d_2.csv": ["a", "3"]},
    )
    ingestion.run()
    unaffected_files = data_files(ingestion, "d/*d_2*")

    write_landing_files(
        ingestion, {"x/d_1.csv": ["a"], "y/d_1.csv": ["b;a", "new;4", "new;5"]}
    )
    ingestion.reload_files(["x/d_1.csv", "y/d_1.csv"], load_no=2)

    rows = silver(ingestion, "d", "a", "b", "source_file_no", "load_no")
    assert rows == [("3", None, 3, 1), ("4", "new", 2, 2), ("5", "new", 2, 2)]
    assert metadata_row_counts(ingestion) == [
        ("x/d_1.csv", 0),
        ("y/d_1.csv", 2),
        ("z/d_2.csv", 1),
    ]
    file_counts = collect_sorted_tuples(
        compute_file_counts(ingestion.spark, ingestion.silver_dir)
    )
    assert file_counts == [("y/d_1.csv", "d", 2, 2, 2), ("z/d_2.csv", "d", 3, 1, 1)]
    assert unaffected_files and data_files(ingestion, "d/*d_2*") == unaffected_files
    with pytest.raises(FileNotFoundError, match="absent_1.csv"):
        ingestion.reload_files(["absent_1.csv"])


def test_preserves_special_characters_in_domain_and_column_names(ingestion):
    domain = "ação [1]=%+"
    write_landing_files(
        ingestion,
        {f"{domain}_1.csv": ["UF;a.b `c`", "SP;1"], f"{domain}_2.csv": ["uf", "PR"]},
    )
    ingestion.run()
    assert list_stored_domains(ingestion.spark, ingestion.silver_dir) == [domain]
    assert silver(ingestion, domain, "uf", "a.b `c`") == [("PR", None), (None, "1")]
    assert silver(ingestion, domain, "UF", "a.b `c`") == [("SP", "1"), (None, None)]


def test_discovers_files_with_hidden_or_special_character_paths(ingestion):
    paths = [
        ".h/dom_1.csv",
        "_old/dom_2.csv",
        "_x=1/dom_3.csv",
        "a:b/dom_4:5.csv",
        "dom_6.csv",
    ]
    write_landing_files(
        ingestion, {path: ["a", path] for path in [*paths, "x/_dom_7.csv", "_2024.csv"]}
    )
    write_landing_files(ingestion, {"dom_empty.csv": b""})
    assert ingestion.run() == IngestReport({"_dom": 1, "dom": 5}, ["_2024.csv"])
    assert silver(ingestion, "dom", "source_file_no", "source_relative_path", "a") == [
        (file_no, path, path) for file_no, path in enumerate(paths, start=1)
    ]
    assert silver(ingestion, "_dom", "a") == [("x/_dom_7.csv",)]
    assert ("dom_empty.csv", 0) in metadata_row_counts(ingestion)
    assert ingestion.landing.manifest().count() == 8


def test_column_with_reserved_name_keeps_values_across_loads(ingestion):
    write_landing_files(ingestion, {"d_1.csv": ["load_no;Obs", "7;a", "8;b", ";c"]})
    ingestion.run()
    write_landing_files(ingestion, {"d_2.csv": ["obs", "d"]})
    ingestion.reload_files(["d_2.csv"], load_no=2)

    assert silver(ingestion, "d", "load_no", collision_alias("load_no"), "Obs") == [
        (1, "7", "a"),
        (1, "8", "b"),
        (1, None, "c"),
        (2, None, None),
    ]
    assert silver(ingestion, "d", "obs")[:2] == [("d",), (None,)]
    counts_df = compute_column_counts(
        ingestion.spark, ingestion.silver_dir, ingestion.metadata_dir
    )
    assert collect_sorted_tuples(
        counts_df, "column_name", "null_count", "distinct_count"
    ) == [("Obs", 0, 3), ("load_no", 1, 2), ("obs", 0, 1)]


def test_reconciliation_reports_files_out_of_sync_with_silver(
    ingestion, tmp_path, caplog
):
    write_landing_files(
        ingestion,
        {"d_same.csv": ["a", "1"], "d_grown.csv": ["a", "1"], "d_gone.csv": ["a", "1"]},
    )
    ingestion.run()
    current_files = {
        "d_same.csv": ["a", "1"],
        "d_grown.csv": ["a", "1", "2"],
        "d_new.csv": ["a", "1"],
    }
    next_ingestion = replace(
        ingestion, raw_dir=write_files(tmp_path / "later", current_files)
    )
    mismatches_df = reconcile(next_ingestion.landing, next_ingestion.silver_dir).filter(
        has_row_count_mismatch()
    )
    assert collect_sorted_tuples(
        mismatches_df, "source_relative_path", "outcome", "record_count", "silver_rows"
    ) == [
        ("d_gone.csv", "withdrawn", None, 1),
        ("d_grown.csv", "silver_only", 2, 1),
        ("d_new.csv", "silver_only", 1, 0),
    ]
    assert "counts of 3 files" in caplog.text


def test_prevents_path_traversal_and_overlapping_directories(spark):
    assert [safe_folder_name(name) for name in ("..", "a/b", "_x")] == [
        "%2E.",
        "a%2Fb",
        "%5Fx",
    ]
    with pytest.raises(ValueError):
        safe_folder_name("")
    with pytest.raises(ValueError, match="apart"):
        Ingestion(spark, "lake/raw", "lake", "metadata")


def test_does_not_overwrite_directory_with_unrelated_files(ingestion):
    write_landing_files(ingestion, {"notes_1.csv": ["a", "1"]})
    write_files(Path(ingestion.silver_dir), {"notes/precious.txt": ["not ours"]})
    with pytest.raises(FileExistsError, match="not replacing"):
        ingestion.run()
    assert Path(ingestion.silver_dir, "notes/precious.txt").exists()


def test_lower_headers_merges_column_case_variants_across_files(ingestion):
    files = {"d_1.csv": ["NUM;Órgão", "77;a"], "d_2.csv": ["órgão;num;Num", "b;78;79"]}
    write_landing_files(ingestion, files)
    replace(ingestion, csv_format=CsvFormat(lower_headers=True)).run()
    assert silver(ingestion, "d", "num", "órgão", "num_3") == [
        ("77", "a", None),
        ("78", "b", "79"),
    ]
