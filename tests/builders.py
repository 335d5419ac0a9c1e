"""Builders for small test inputs. All records are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from milepost.domains import (
    ACCIDENTS,
    COLUMN_TYPES,
    DOMAINS,
    LOCALITIES,
    VEHICLES,
    VICTIMS,
    Domain,
    Sources,
)
from milepost.operators.frames import create_local_dataframe

FIRST, SECOND = "20230613", "20230712"

_ACCIDENT_HEADER = ";".join(ACCIDENTS.columns[:14])

# Covers null keys, an invalid date, an invalid number, a redelivered accident, a duplicate row
# and a locality with two versions.
EXAMPLE_FILES = {
    f"s1/{ACCIDENTS.feed}_{FIRST}.csv": [
        _ACCIDENT_HEADER,
        "1;2023-01-02;L1;MANHA;60;SIMPLES;SIM;NAO;NAO;1;0;2;2;0",
        "2;2023-01-01;L2;NOITE;100;DUPLA;;NAO;SIM;1;1;3;2;1",
        "3;2023-02-30;L1;MANHA;100;SIMPLES;SIM;NAO;NAO;1;0;1;1;x",
    ],
    f"s2/{ACCIDENTS.feed}_{SECOND}.csv": [
        _ACCIDENT_HEADER,
        "1;2023-02-01;L1;MANHA;60;SIMPLES;SIM;NAO;NAO;1;1;2;1;1",
    ],
    f"s1/{LOCALITIES.feed}_{FIRST}.csv": [
        ";".join(LOCALITIES.columns),
        "L1;2023;1;SUDESTE;SP;1000001;ALFA;SIM;1000;500;400",
        "L1;2023;01;SUDESTE;SP;1000001;ALFA;SIM;1000;500;400",
        "L2;2023;1;SUL;PR;1000002;BETA;NAO;200;90;80",
        "L2;2023;1;SUL;PR;1000002;BETA;NAO;200;95;80",
    ],
    f"s1/{VICTIMS.feed}_{FIRST}.csv": [
        ";".join(VICTIMS.columns),
        "1;2023-01-02;L1;18-24;F;MOTORISTA;LEVE;CINTO;SIM;NAO;1;1;0",
        "1;2023-01-02;L1;18-24;F;MOTORISTA;LEVE;CINTO;SIM;NAO;1;1;0",
        "2;2023-01-01;L2;25-34;M;PASSAGEIRO;OBITO;;NAO;DESCONHECIDO;3;2;1",
        "3;2023-02-30;L1;;M;PEDESTRE;LEVE;;NAO;NAO APLICAVEL;1;;",
    ],
    f"s1/{VEHICLES.feed}_{FIRST}.csv": [
        ";".join(VEHICLES.columns),
        "1;MOTO;NAO;1",
        "2;AUTOMOVEL;;2",
        "3;AUTOMOVEL;NAO;1",
    ],
}


def write_files(output_dir: Path, files: Mapping[str, Iterable[str] | bytes]) -> str:
    for name, content in files.items():
        path = output_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        is_bytes = isinstance(content, bytes)
        path.write_bytes(
            content if is_bytes else "".join(f"{line}\n" for line in content).encode()
        )
    return str(output_dir)


def make_arrow_table(domain: Domain, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the combined delivery schema. Omitted data columns are null."""
    string_columns = (*domain.columns, "source_relative_path", "reference_date")
    schema = pa.schema(
        [("row_id", pa.int64()), *((name, pa.string()) for name in string_columns)]
    )
    defaults = {
        "source_relative_path": f"{domain.feed}_{FIRST}.csv",
        "reference_date": FIRST,
    }
    rows = [
        {"row_id": row_id, **defaults, **record}
        for row_id, record in enumerate(records, start=1)
    ]
    return pa.Table.from_pylist(rows, schema)


def make_domain_df(
    spark: SparkSession, domain: Domain, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(domain, records))


def write_tables(output_dir: Path, records: Mapping[str, Iterable[Mapping]]) -> str:
    """Write one Parquet table of combined deliveries per domain, empty if it has no records."""
    for domain in DOMAINS:
        table = make_arrow_table(domain, records.get(domain.name, []))
        pq.write_table(table, output_dir / f"{domain.name}.parquet")
    return str(output_dir)


def make_example_sources(
    spark: SparkSession, **extra_records: list[Mapping]
) -> Sources:
    """Build one DataFrame per domain from ``EXAMPLE_FILES``, followed by any ``extra_records``."""

    def iter_records(domain: Domain) -> Iterable[Mapping]:
        for path, (header, *lines) in EXAMPLE_FILES.items():
            for line in lines if domain.feed in path else ():
                values = [value or None for value in line.split(";")]
                yield dict(zip(header.split(";"), values), reference_date=path[-12:-4])
        yield from extra_records.get(domain.name, [])

    return {
        domain.name: make_domain_df(spark, domain, iter_records(domain))
        for domain in DOMAINS
    }


def make_string_df(spark: SparkSession, **columns: list[str | None]) -> DataFrame:
    schema = ", ".join(f"{name} string" for name in columns)
    return create_local_dataframe(spark, zip(*columns.values(), strict=True), schema)


def collect_sorted_tuples(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = map(tuple, (df.select(*column_names) if column_names else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def make_edge_case_records(seed: int = 0, count: int = 300) -> dict[str, list[dict]]:
    """Generate synthetic records for all four domains by sampling edge-case values.

    Row IDs are sparse and can be negative, deliveries are interleaved in source order, and
    reference dates may be invalid. A third of the rows share one accident number and one locality.
    """
    rng = random.Random(seed)
    text_values = [
        None,
        "",
        " ",
        "NA",
        "<<NULL>>",
        "SIM",
        " não ",
        "NOITE",
        "a|b",
        "é",
        "🚗",
        "～",
        "x" * 60,
    ]
    numeric_values = [
        None,
        "",
        "0",
        "1",
        "1",
        "2",
        "-3",
        "02",
        "2.0",
        "1e1",
        "2.5",
        "-0",
        "x",
        "2147483647",
        "3e9",
    ]
    date_values = [
        None,
        "",
        "2022-12-31",
        "2023-01-01",
        "2023-01-01T10:00:00",
        "2024-01-15",
        "2023-02-30",
    ]
    values_by_column = {
        "num_acidente": [
            *["S/N"] * 15,
            None,
            "",
            "007",
            "7.0",
            "9" * 17,
            "9" * 19,
            *map(str, range(24)),
        ],
        "chv_localidade": [*["hot"] * 6, None, "", " ", "NA", *"abcdefgh"],
        "data_acidente": [
            *date_values,
            "0001-01-01",
            "9999-12-31",
            "01/02/2023",
            "20230102",
        ],
        "hora_acidente": [None, "10:00", "10:30", "11:01", "24:00", "9:00"],
        "latitude_acidente": [None, "0", "0.001", "-0.000005", "90", "91", "1,5"],
        "longitude_acidente": ["0", "0.001", "0.00101", "-180"],
        "ano_referencia": [None, "2022", "2023", "-1", "2147483647"],
        "mes_referencia": [None, "0", "1", "01", "12", "13"],
        "faixa_idade": [None, "", "0-17", "65+"],
        "genero": [None, "FEMININO", "MASCULINO"],
        "gravidade_lesao": [None, "LEVE", "OBITO"],
        "uf": [None, "", "SP", "SP  ", "PR", "ABC"],
        "reference_date": [
            "20211013",
            "20220630",
            "20220701",
            "20230701",
            "final",
            "7",
            "",
        ],
    }

    def make_record(domain: Domain, row_id: int) -> dict:
        values = {
            name: rng.choice(
                values_by_column.get(
                    name, numeric_values if name in COLUMN_TYPES else text_values
                )
            )
            for name in (*domain.columns, "reference_date")
        }
        return {"row_id": row_id, **values}

    def make_records(domain: Domain) -> list[dict]:
        row_ids = rng.sample(range(-(2**61), 2**61), count)
        originals = [make_record(domain, row_id) for row_id in row_ids[count // 5 :]]
        return originals + [
            record | {"row_id": row_id}
            for record, row_id in zip(originals, row_ids[: count // 5])
        ]

    return {domain.name: make_records(domain) for domain in DOMAINS}
