"""The road-accident warehouse: names, types and length limits of its eight tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.domains import ACCIDENT_COUNTS, ACCIDENTS, LOCALITIES, VEHICLES, VICTIMS
from milepost.functions.dates import weekday_name, year_month
from milepost.functions.numbers import as_number
from milepost.functions.text import holds
from milepost.star.schema import (
    Dimension,
    Fact,
    Field,
    Parent,
    big_integer,
    integer,
    text,
)


def _has_death() -> Column:
    return holds(as_number("qtde_obitos") > 0)


def _has_injury() -> Column:
    """Return the gold injury flag. Unlike silver's, it requires more than one person involved."""
    involved_count = as_number("qtde_envolvidos")
    return holds(
        (involved_count > 1) & (as_number("qtde_feridosilesos") < involved_count)
    )


DATE = Dimension(
    name="dim_tempo",
    key="pk_tempo",
    domain=ACCIDENTS.name,
    attributes=(Field("data", "date", "data_acidente"),),
    derived=(
        Field("ano", "int", formula=lambda: F.year("data")),
        Field("mes", "int", formula=lambda: F.month("data")),
        Field("mes_ano", "int", formula=lambda: year_month("data")),
        Field(
            "dia_semana", "string", formula=lambda: weekday_name("data"), max_length=20
        ),
    ),
)

LOCALITY = Dimension(
    name="dim_localidade",
    key="pk_localidade",
    domain=LOCALITIES.name,
    attributes=(
        text("localidade", 100, source="chv_localidade"),
        integer("ano_ref", source="ano_referencia"),
        integer("mes_ref", source="mes_referencia"),
        text("regiao", 50),
        text("uf", 2),
        integer("cod_ibge", source="codigo_ibge"),
        text("municipio", 100),
        text("regiao_metropolitana", 20),
        big_integer("qtde_habitantes"),
        big_integer("frota_total"),
        big_integer("frota_circulante"),
    ),
    matched_on=("localidade",),
)

ROAD_CONDITION = Dimension(
    name="dim_condicao_via",
    key="pk_condicao_via",
    domain=ACCIDENTS.name,
    attributes=(
        text("fase_dia", 50),
        text("lim_velocidade", 30),
        text("tp_pista", 50),
        text("ind_guardrail", 20),
        text("ind_cantcentral", 20),
        text("ind_acostamento", 20),
    ),
)

VICTIM_PROFILE = Dimension(
    name="dim_vitima",
    key="pk_vitima",
    domain=VICTIMS.name,
    attributes=(
        text("faixa_idade", 50),
        text("genero", 20),
        text("tp_envolvido", 50),
        text("gravidade_lesao", 50),
        text("equip_seguranca", 100),
        text("ind_motorista", 20),
        text("susp_alcool", 20),
    ),
)

VEHICLE_TYPE = Dimension(
    name="dim_tipo_veiculo",
    key="pk_tipo_veiculo",
    domain=VEHICLES.name,
    attributes=(text("tipo_veiculo", 100), text("ind_veic_estrangeiro", 20)),
)

ACCIDENT_FACT = Fact(
    name="fato_acidente",
    key="pk_fato_acidente",
    domain=ACCIDENTS.name,
    business_key=big_integer("num_acidente"),
    dimensions=(DATE, LOCALITY, ROAD_CONDITION),
    measures=tuple(integer(name) for name in ACCIDENT_COUNTS),
)

VICTIM_FACT = Fact(
    name="fato_vitima",
    key="pk_fato_vitima",
    domain=VICTIMS.name,
    business_key=big_integer("num_acidente"),
    dimensions=(DATE, LOCALITY, VICTIM_PROFILE),
    measures=(
        Field("flag_obito", "boolean", formula=_has_death),
        Field("flag_ferido", "boolean", formula=_has_injury),
    ),
)

VEHICLE_FACT = Fact(
    name="fato_veiculo_acidente",
    key="pk_fato_veiculo",
    domain=VEHICLES.name,
    business_key=big_integer("num_acidente"),
    dimensions=(DATE, LOCALITY, VEHICLE_TYPE),
    measures=(integer("qtde_veiculos"),),
    parent=Parent(ACCIDENTS.name, on="num_acidente", dimensions=(DATE, LOCALITY)),
)

DIMENSIONS = (DATE, LOCALITY, ROAD_CONDITION, VICTIM_PROFILE, VEHICLE_TYPE)
FACTS = (ACCIDENT_FACT, VICTIM_FACT, VEHICLE_FACT)

# In load order: each table comes after the tables it references.
TABLES = (*DIMENSIONS, *FACTS)
