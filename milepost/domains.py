"""Schemas and column types for the four data domains that agencies deliver."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from milepost.functions.casting import cast_text

# DataFrames keyed by domain name. Each has the domain's data columns as strings, `row_id` (unique,
# in source order), `source_relative_path` and `reference_date` (the delivery date). If row IDs are
# not stable across runs, it also has `source_order`, a deterministic key with the same sort order.
Sources = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Domain:
    """A data domain. ``feed`` and ``legacy_feed`` are its current and legacy file name prefixes."""

    name: str
    feed: str
    legacy_feed: str
    columns: tuple[str, ...]
    flags: tuple[str, ...]


ACCIDENT_IDENTITY = ("num_acidente", "data_acidente", "chv_localidade")
ROAD_FLAGS = ("ind_guardrail", "ind_cantcentral", "ind_acostamento")
ROAD_ATTRIBUTES = ("fase_dia", "lim_velocidade", "tp_pista", *ROAD_FLAGS)
VICTIM_FLAGS = ("ind_motorista", "susp_alcool")
VICTIM_ATTRIBUTES = (
    "faixa_idade",
    "genero",
    "tp_envolvido",
    "gravidade_lesao",
    "equip_seguranca",
    *VICTIM_FLAGS,
)
PEOPLE_COUNTS = ("qtde_envolvidos", "qtde_feridosilesos", "qtde_obitos")
ACCIDENT_COUNTS = ("qtde_acidente", "qtde_acid_com_obitos", *PEOPLE_COUNTS)
ACCIDENT_DETAILS = (
    "hora_acidente",
    "tp_acidente",
    "cond_meteorologica",
    "end_acidente",
    "latitude_acidente",
    "longitude_acidente",
)
LOCALITY_COUNTS = ("qtde_habitantes", "frota_total", "frota_circulante")

ACCIDENTS = Domain(
    name="acidentes",
    feed="Acidentes_DadosAbertos",
    legacy_feed="acidentes_dados_abertos",
    columns=(*ACCIDENT_IDENTITY, *ROAD_ATTRIBUTES, *ACCIDENT_COUNTS, *ACCIDENT_DETAILS),
    flags=ROAD_FLAGS,
)
VICTIMS = Domain(
    name="vitimas",
    feed="Vitimas_DadosAbertos",
    legacy_feed="vitimas",
    columns=(*ACCIDENT_IDENTITY, *VICTIM_ATTRIBUTES, *PEOPLE_COUNTS),
    flags=VICTIM_FLAGS,
)
VEHICLES = Domain(
    name="tipo_veiculo",
    feed="TipoVeiculo_DadosAbertos",
    legacy_feed="tipo_veiculo",
    columns=("num_acidente", "tipo_veiculo", "ind_veic_estrangeiro", "qtde_veiculos"),
    flags=("ind_veic_estrangeiro",),
)
LOCALITIES = Domain(
    name="localidade",
    feed="Localidade_DadosAbertos",
    legacy_feed="localidade",
    columns=(
        "chv_localidade",
        "ano_referencia",
        "mes_referencia",
        "regiao",
        "uf",
        "codigo_ibge",
        "municipio",
        "regiao_metropolitana",
        *LOCALITY_COUNTS,
    ),
    flags=("regiao_metropolitana",),
)
DOMAINS = (ACCIDENTS, VICTIMS, VEHICLES, LOCALITIES)

# Target types of the non-string source columns, shared across all domains.
COLUMN_TYPES = {
    "num_acidente": "bigint",
    "data_acidente": "date",
    **dict.fromkeys((*ACCIDENT_COUNTS, "qtde_veiculos"), "int"),
    **dict.fromkeys(("ano_referencia", "mes_referencia", "codigo_ibge"), "int"),
    **dict.fromkeys(LOCALITY_COUNTS, "bigint"),
}


def cast_column(name: str) -> Column:
    """Cast a source column to its target type; invalid values and empty strings become null."""
    return cast_text(name, COLUMN_TYPES.get(name, "string"))


def cast_columns(*names: str) -> list[Column]:
    """Apply ``cast_column`` to each column, preserving its name."""
    return [cast_column(name).alias(name) for name in names]
