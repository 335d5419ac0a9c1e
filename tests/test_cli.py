from __future__ import annotations

import pytest

from milepost import cli
from milepost.sinks.store import TableStore
from tests.builders import EXAMPLE_FILES, collect_sorted_tuples, write_files


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_end_to_end_from_raw_files_to_report(spark, run, tmp_path, capsys, caplog):
    raw, silver, metadata, gold = (
        tmp_path / name for name in ("raw", "silver", "metadata", "gold")
    )
    write_files(raw, EXAMPLE_FILES)

    assert run("run", raw, silver, metadata, gold) == 0
    assert "fato_acidente: 5 rows" in capsys.readouterr().out
    fact_df = TableStore(spark, str(gold)).read("fato_acidente")
    assert collect_sorted_tuples(fact_df, "pk_fato_acidente", "num_acidente") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 3),
        (5, 1),
    ]

    assert run("report", gold, "month-region", "--output", tmp_path / "report") == 0
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "report")), "mes_ano", "regiao", "deaths"
    ) == [
        (202301, "SUDESTE", 0),
        (202301, "SUL", 2),
        (202302, "SUDESTE", 1),
        (None, "SUDESTE", 0),
    ]

    orphan_file = "s3/TipoVeiculo_DadosAbertos_20231001.csv"
    write_files(
        raw,
        {
            orphan_file: [
                "num_acidente;tipo_veiculo;ind_veic_estrangeiro",
                "01;MOTO;NAO",
            ]
        },
    )
    assert run("ingest", raw, silver, metadata, "--files", orphan_file) == 0
    assert run("gold", silver, gold, "--mode", "append") == 1
    assert "fato_veiculo_acidente.pk_localidade" in caplog.text

    assert run("stack", silver, tmp_path / "tables") == 0
    assert run("query", tmp_path / "tables", "quality.orphan_rows") == 0
    assert "other_spelling" in capsys.readouterr().out


def test_gold_without_silver_fails_cleanly(run, tmp_path, caplog):
    assert run("gold", tmp_path / "silver", tmp_path / "gold") == 1
    assert "no finished load of Acidentes_DadosAbertos" in caplog.text


def test_unknown_query_exits_with_usage_error(run, tmp_path):
    with pytest.raises(SystemExit):
        run("query", tmp_path, "quality.absent")
