from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from milepost.cleaning.date_formats import DateParsingOptions
from milepost.plans import gold, releases
from milepost.plans.resumable import load_by_delivery, unresolved_table_name
from milepost.quality.keys import UnresolvedKeysError, audit_keys, require_resolved_keys
from milepost.sinks.store import TableStore
from milepost.sources.deliveries import delivered
from milepost.star.model import ACCIDENT_FACT, DATE, DIMENSIONS, FACTS, TABLES
from tests.builders import (
    FIRST,
    SECOND,
    make_example_sources,
    make_string_df,
    collect_sorted_tuples,
)

ORPHAN_VEHICLE = {
    "num_acidente": "99",
    "tipo_veiculo": "MOTO",
    "ind_veic_estrangeiro": "NAO",
}
MISDATED_VICTIM = {"data_acidente": "2023-03-01", "chv_localidade": "L1"}
OVERLONG_STATE_LOCALITY = {"chv_localidade": "L3", "uf": "ABC"}
COUNT_OVERFLOW_ACCIDENT = {"chv_localidade": "L1", "qtde_obitos": "3e9"}
LATE_ACCIDENT = {
    "num_acidente": "8",
    "chv_localidade": "L1",
    "source_relative_path": "late.csv",
}


def collect_tables(store, tables=TABLES):
    return {
        name: collect_sorted_tuples(df)
        for name, df in gold.read_tables(store.snapshot(), tables).items()
    }


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> TableStore:
    store = TableStore(spark, str(tmp_path_factory.mktemp("gold")))
    gold.refresh_all(store, make_example_sources(spark)).require_published()
    return store


def test_builds_expected_dimensions_from_example_sources(published):
    assert collect_sorted_tuples(
        published.read("dim_tempo"), "pk_tempo", "data", "mes_ano", "dia_semana"
    ) == [
        (1, date(2023, 1, 1), 202301, "Sunday"),
        (2, date(2023, 1, 2), 202301, "Monday"),
        (3, date(2023, 2, 1), 202302, "Wednesday"),
        (4, None, None, None),
    ]
    localities = collect_sorted_tuples(
        published.read("dim_localidade"), "pk_localidade", "localidade", "frota_total"
    )
    assert localities == [(1, "L1", 500), (2, "L2", 90), (3, "L2", 95)]
    road_conditions = collect_sorted_tuples(
        published.read("dim_condicao_via"),
        "pk_condicao_via",
        "fase_dia",
        "lim_velocidade",
    )
    assert road_conditions == [
        (1, "MANHA", "100"),
        (2, "MANHA", "60"),
        (3, "NOITE", "100"),
    ]
    victim_profiles = collect_sorted_tuples(
        published.read("dim_vitima"), "pk_vitima", "faixa_idade"
    )
    assert victim_profiles == [(1, "18-24"), (2, "25-34"), (3, None)]
    vehicle_types = collect_sorted_tuples(published.read("dim_tipo_veiculo"))
    assert vehicle_types == [
        (1, "AUTOMOVEL", "NAO"),
        (2, "AUTOMOVEL", None),
        (3, "MOTO", "NAO"),
    ]


def test_builds_expected_facts_from_example_sources(published):
    assert collect_tables(published, FACTS) == {
        "fato_acidente": [
            (1, 1, 2, 1, 2, 1, 0, 2, 2, 0),
            (2, 2, 1, 2, 3, 1, 1, 3, 2, 1),
            (3, 2, 1, 3, 3, 1, 1, 3, 2, 1),
            (4, 3, 4, 1, 1, 1, 0, 1, 1, None),
            (5, 1, 3, 1, 2, 1, 1, 2, 1, 1),
        ],
        "fato_vitima": [
            (1, 1, 2, 1, 1, False, False),
            (2, 1, 2, 1, 1, False, False),
            (3, 2, 1, 2, 2, True, True),
            (4, 2, 1, 3, 2, True, True),
            (5, 3, 4, 1, 3, False, False),
        ],
        "fato_veiculo_acidente": [
            (1, 1, 2, 1, 3, 1),
            (2, 2, 1, 2, 2, 2),
            (3, 2, 1, 3, 2, 2),
            (4, 3, 4, 1, 1, 1),
        ],
    }


def test_table_previews_match_declared_schemas_and_row_counts(published):
    previews = gold.preview_tables(published.snapshot(), rows=2)
    for table in TABLES:
        row_count, preview_df = previews[table.name]
        assert preview_df.dtypes == [
            (field.name, field.data_type) for field in table.fields
        ]
        assert [row[0] for row in preview_df.collect()] == [1, 2]
        assert row_count == published.read(table.name).count()


def test_rejected_refresh_reports_all_violations_and_leaves_store_unchanged(
    spark, published
):
    tables_before = published.snapshot().tables
    invalid_sources = make_example_sources(
        spark,
        tipo_veiculo=[ORPHAN_VEHICLE],
        vitimas=[MISDATED_VICTIM],
        localidade=[OVERLONG_STATE_LOCALITY],
        acidentes=[COUNT_OVERFLOW_ACCIDENT] * 2,
    )

    report = gold.refresh_all(published, invalid_sources)

    # The orphan vehicle's date key resolves because the date dimension has a null member.
    assert sorted(map(str, report.faults)) == [
        "acidentes.qtde_obitos: range in 2 rows",
        "fato_veiculo_acidente.pk_localidade: null_key in 1 rows",
        "fato_vitima.pk_tempo: null_key in 1 rows",
        "localidade.uf: length in 1 rows",
    ]
    with pytest.raises(gold.LoadValidationError, match="localidade.uf"):
        report.require_published()
    assert published.snapshot().tables == tables_before
    assert published.superseded_folders() == []


def test_orphan_vehicle_loads_when_date_and_locality_have_null_members(spark, store):
    sources = make_example_sources(
        spark, tipo_veiculo=[ORPHAN_VEHICLE], localidade=[{"chv_localidade": ""}]
    )
    assert gold.refresh_all(store, sources).published
    assert collect_sorted_tuples(store.read("fato_veiculo_acidente"))[-1] == (
        5,
        99,
        4,
        4,
        3,
        None,
    )


def test_refresh_raises_on_missing_domain(spark, store):
    sources = dict(make_example_sources(spark))
    del sources["vitimas"]
    with pytest.raises(ValueError, match="vitimas"):
        gold.refresh_all(store, sources)


def test_fact_refresh_preserves_dimensions_and_rejects_unknown_members(
    spark, store, published
):
    gold.seed_dimensions(store, make_example_sources(spark))
    dimensions = {
        table.name: store.snapshot().tables[table.name] for table in DIMENSIONS
    }
    assert gold.refresh_facts(store, make_example_sources(spark)).published
    unknown_member_sources = make_example_sources(
        spark, tipo_veiculo=[{"num_acidente": "1", "tipo_veiculo": "TRATOR"}]
    )
    assert (
        "pk_tipo_veiculo" in gold.refresh_facts(store, unknown_member_sources).reasons
    )
    assert collect_tables(store) == collect_tables(published)
    assert dimensions.items() <= store.snapshot().tables.items()


def test_append_continues_surrogate_key_sequence_and_skips_loaded_rows(
    spark, store, published
):
    sources = make_example_sources(spark)
    gold.seed_dimensions(store, sources)
    gold.refresh_facts(store, delivered(sources, before=SECOND))
    assert gold.append_deliveries(store, sources).built_rows["fato_acidente"] == 1
    assert (
        gold.append_deliveries(store, sources, since=SECOND).built_rows["fato_acidente"]
        == 0
    )
    assert collect_tables(store, FACTS) == collect_tables(published, FACTS)


def test_interrupted_load_resumes_from_incomplete_delivery(spark, store, published):
    sources = make_example_sources(
        spark, acidentes=[{"chv_localidade": "L9", "reference_date": SECOND}]
    )
    gold.seed_dimensions(store, make_example_sources(spark), ACCIDENT_FACT.dimensions)

    def interrupt_second_delivery(delivery):
        if delivery == SECOND:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load_by_delivery(store, ACCIDENT_FACT, sources, interrupt_second_delivery)
    assert set(
        collect_sorted_tuples(store.read(ACCIDENT_FACT.name), "reference_date")
    ) == {(FIRST,)}

    assert load_by_delivery(TableStore(spark, store.root), ACCIDENT_FACT, sources) == [
        SECOND
    ]
    loaded_rows = collect_sorted_tuples(
        store.read(ACCIDENT_FACT.name), *ACCIDENT_FACT.columns
    )
    assert loaded_rows == collect_sorted_tuples(published.read(ACCIDENT_FACT.name))
    assert collect_sorted_tuples(
        store.read(unresolved_table_name(ACCIDENT_FACT)), "row_id"
    ) == [(5,)]


def test_unresolved_keys_error_reports_table_and_nonzero_null_counts(spark):
    df = make_string_df(spark, a=[None, None], b=["1", "2"], c=["1", None])
    require_resolved_keys("sales", df, ["b"])
    with pytest.raises(
        UnresolvedKeysError,
        match="^sales has unresolved keys: a in 2 rows, c in 1 rows$",
    ):
        require_resolved_keys("sales", df, ["a", "b", "c"])


def test_key_audit_detects_duplicate_keys_and_orphaned_foreign_keys(published):
    tables = gold.read_tables(published.snapshot())
    tables["fato_vitima"] = tables["fato_vitima"].union(tables["fato_vitima"])
    tables["dim_condicao_via"] = tables["dim_condicao_via"].filter(
        "pk_condicao_via != 3"
    )
    assert collect_sorted_tuples(
        audit_keys(tables, TABLES).filter("violations > 0")
    ) == [
        ("dim_localidade", "localidade", "natural_key", 1),
        ("fato_acidente", "pk_condicao_via", "foreign_key", 2),
        ("fato_vitima", "pk_fato_vitima", "primary_key", 5),
    ]


def test_standardizes_additional_date_formats(spark):
    sources = {"a": make_string_df(spark, data_acidente=["02/01/2023", "x"])}
    assert collect_sorted_tuples(
        DateParsingOptions(["dd/MM/yyyy"]).standardize(sources)["a"]
    ) == [("2023-01-02",), ("x",)]


@pytest.mark.parametrize(
    "refresh, keys", [(gold.refresh_all, (1, 1, 1)), (gold.refresh_facts, (4, 1, 3))]
)
def test_refresh_overwrites_existing_tables_with_smaller_dataset(
    spark, store, refresh, keys
):
    sources = dict(make_example_sources(spark))
    gold.refresh_all(store, sources).require_published()
    for fact in FACTS:
        sources[fact.domain] = sources[fact.domain].filter("num_acidente = '3'")
    refresh(store, sources).require_published()
    date_key, locality_key, victim_key = keys
    assert collect_tables(store, FACTS) == {
        "fato_acidente": [(1, 3, date_key, locality_key, 1, 1, 0, 1, 1, None)],
        "fato_vitima": [(1, 3, date_key, locality_key, victim_key, False, False)],
        "fato_veiculo_acidente": [(1, 3, date_key, locality_key, 1, 1)],
    }
    assert store.read(DATE.name).count() == date_key


def test_late_arriving_file_for_loaded_delivery_is_appended_once(spark, store, caplog):
    all_sources = make_example_sources(spark, acidentes=[LATE_ACCIDENT])
    gold.seed_dimensions(store, all_sources)
    gold.refresh_facts(store, make_example_sources(spark))
    assert gold.append_deliveries(store, all_sources).built_rows["fato_acidente"] == 1
    modified_sources = make_example_sources(spark, acidentes=[LATE_ACCIDENT] * 2)
    assert (
        gold.append_deliveries(store, modified_sources).built_rows["fato_acidente"] == 0
    )
    assert "late.csv, have changed" in caplog.text
    stored_rows = collect_sorted_tuples(
        store.read("fato_acidente"), "pk_fato_acidente", "num_acidente"
    )
    assert stored_rows[4:] == [(5, 1), (6, 8)]


def test_release_comparison_writes_changed_rows_and_key_mappings(published, store):
    old_tables = gold.read_tables(published.snapshot())
    rekeyed_tables = {
        name: df.filter("pk_tempo != 1").withColumn("pk_tempo", F.col("pk_tempo") - 1)
        for name, df in old_tables.items()
        if "pk_tempo" in df.columns
    }
    summary_df = releases.compare_releases(
        old_tables, old_tables | rekeyed_tables, store
    )
    assert collect_sorted_tuples(summary_df.filter("table_name = 'dim_tempo'")) == [
        ("dim_tempo", None, 4, 3, 0, 1, 3)
    ]
    assert collect_sorted_tuples(store.read(releases.key_map_table_name(DATE))) == [
        (1, None),
        (2, 1),
        (3, 2),
        (4, 3),
    ]
    changes_df = store.read(releases.changes_table_name(ACCIDENT_FACT))
    assert (
        collect_sorted_tuples(changes_df, "num_acidente", "pk_tempo", "removed_rows")
        == [(2, -1, 1)] * 2
    )
