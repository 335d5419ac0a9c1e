"""Equivalent DuckDB SQL for the gold tables. Table name suffixes distinguish separate builds."""

from __future__ import annotations

from milepost.domains import (
    ACCIDENT_COUNTS,
    DOMAINS,
    LOCALITY_COUNTS,
    ROAD_ATTRIBUTES,
    ROAD_FLAGS,
    VICTIM_ATTRIBUTES,
)
from milepost.functions.duckdb_sql import (
    bigint,
    day,
    null_if_empty_columns,
    flag,
    integer,
    integers,
    number,
    same,
)

VEHICLE_ATTRIBUTES = ("tipo_veiculo", "ind_veic_estrangeiro")

LOCALITY_SELECT_LIST = f"""
    nullif(chv_localidade, '') AS localidade, {integer("ano_referencia")} AS ano_ref,
    {integer("mes_referencia")} AS mes_ref, {null_if_empty_columns(["regiao", "uf"])},
    {integer("codigo_ibge")} AS cod_ibge, {null_if_empty_columns(["municipio", "regiao_metropolitana"])},
    {integers(LOCALITY_COUNTS, "BIGINT")}"""

LOCALITY_ORDER = """localidade, ano_ref, mes_ref, regiao, uf, cod_ibge, municipio,
    regiao_metropolitana, qtde_habitantes, frota_total, frota_circulante"""

VICTIM_FLAGS = f"""
    coalesce({number("qtde_obitos")} > 0, false) AS flag_obito,
    coalesce({number("qtde_envolvidos")} > 1
        AND {number("qtde_feridosilesos")} < {number("qtde_envolvidos")}, false) AS flag_ferido"""


def sources(suffix: str, condition: str) -> str:
    return ", ".join(
        f"{d.name}{suffix} AS (FROM {d.name} WHERE {condition})" for d in DOMAINS
    )


def _dimension_sql(key: str, attributes: tuple[str, ...], table: str) -> str:
    return f"""SELECT row_number() OVER (ORDER BY {", ".join(attributes)})::INT AS {key}, *
        FROM (SELECT DISTINCT {null_if_empty_columns(attributes)} FROM {table})"""


def dimensions(suffix: str = "") -> str:
    return f"""
    dim_tempo{suffix} AS (
        SELECT row_number() OVER (ORDER BY data)::INT AS pk_tempo, data, year(data)::INT AS ano,
            month(data)::INT AS mes, (year(data) * 100 + month(data))::INT AS mes_ano,
            dayname(data) AS dia_semana
        FROM (SELECT DISTINCT {day("data_acidente")} AS data FROM acidentes{suffix})),
    dim_localidade{suffix} AS (
        SELECT row_number() OVER (ORDER BY {LOCALITY_ORDER})::INT AS pk_localidade, *
        FROM (SELECT DISTINCT {LOCALITY_SELECT_LIST} FROM localidade{suffix})),
    dim_condicao_via{suffix} AS (
        {_dimension_sql("pk_condicao_via", ROAD_ATTRIBUTES, f"acidentes{suffix}")}),
    dim_vitima{suffix} AS ({_dimension_sql("pk_vitima", VICTIM_ATTRIBUTES, f"vitimas{suffix}")}),
    dim_tipo_veiculo{suffix} AS (
        {_dimension_sql("pk_tipo_veiculo", VEHICLE_ATTRIBUTES, f"tipo_veiculo{suffix}")})"""


def facts(
    suffix: str = "", against: str | None = None, parents: str | None = None
) -> str:
    """Return CTEs for the three fact tables, each ending with ``row_id`` and ``reference_date``."""
    against = suffix if against is None else against
    parents = suffix if parents is None else parents

    def fact_sql(
        key: str,
        source: str,
        dimension: str,
        attributes: tuple[str, ...],
        measures: str,
    ) -> str:
        return f"""
        SELECT row_number() OVER (ORDER BY row_id, pk_localidade) AS {key}, num_acidente, pk_tempo,
            pk_localidade, pk_{dimension}, COLUMNS('^(flag_|qtde_[^h])'), row_id, reference_date
        FROM (
            SELECT row_id, reference_date, {bigint("num_acidente")} AS num_acidente,
                {day("data_acidente")} AS data, nullif(chv_localidade, '') AS localidade,
                {null_if_empty_columns(attributes)}, {measures}
            FROM {source}) s
        LEFT JOIN dim_tempo{against} t ON {same("s", "t", ["data"])}
        LEFT JOIN dim_localidade{against} l ON {same("s", "l", ["localidade"])}
        LEFT JOIN dim_{dimension}{against} d ON {same("s", "d", attributes)}"""

    vehicles = f"""(
        SELECT v.*, a.data_acidente, a.chv_localidade
        FROM tipo_veiculo{suffix} v
        LEFT JOIN (
            FROM acidentes{parents}
            QUALIFY row_number() OVER (PARTITION BY num_acidente ORDER BY row_id) = 1
        ) a ON {same("v", "a", ["num_acidente"])})"""
    accident_fact = fact_sql(
        "pk_fato_acidente",
        f"acidentes{suffix}",
        "condicao_via",
        ROAD_ATTRIBUTES,
        integers(ACCIDENT_COUNTS),
    )
    victim_fact = fact_sql(
        "pk_fato_vitima", f"vitimas{suffix}", "vitima", VICTIM_ATTRIBUTES, VICTIM_FLAGS
    )
    vehicle_fact = fact_sql(
        "pk_fato_veiculo",
        vehicles,
        "tipo_veiculo",
        VEHICLE_ATTRIBUTES,
        integers(["qtde_veiculos"]),
    )
    return f"""fato_acidente{suffix} AS ({accident_fact}), fato_vitima{suffix} AS ({victim_fact}),
        fato_veiculo_acidente{suffix} AS ({vehicle_fact})"""


STAR = f"{dimensions()}, {facts()}"
EARLY_DIMENSIONS = (
    f"""{sources("_early", "reference_date < '20230701'")}, {dimensions("_early")}"""
)

DATE_DIMENSION = f"WITH {dimensions()} SELECT * FROM dim_tempo"
LOCALITY_DIMENSION = f"WITH {dimensions()} SELECT * FROM dim_localidade"
ROAD_DIMENSION = f"WITH {dimensions()} SELECT * FROM dim_condicao_via"
VICTIM_DIMENSION = f"WITH {dimensions()} SELECT * FROM dim_vitima"
VEHICLE_DIMENSION = f"WITH {dimensions()} SELECT * FROM dim_tipo_veiculo"

ACCIDENT_FACT = (
    f"WITH {STAR} SELECT * EXCLUDE (row_id, reference_date) FROM fato_acidente"
)
VICTIM_FACT = f"WITH {STAR} SELECT * EXCLUDE (row_id, reference_date) FROM fato_vitima"
VEHICLE_FACT = (
    f"WITH {STAR} SELECT * EXCLUDE (row_id, reference_date) FROM fato_veiculo_acidente"
)

FIRST_ROW_PER_ACCIDENT = f"""
SELECT num_acidente, {day("data_acidente")} AS data_acidente, chv_localidade
FROM acidentes
QUALIFY row_number() OVER (PARTITION BY num_acidente ORDER BY row_id) = 1"""

_ROAD = ", ".join(ROAD_ATTRIBUTES)
CLEANED_ROAD_DIMENSION = f"""
WITH raw AS (SELECT {null_if_empty_columns(ROAD_ATTRIBUTES)} FROM acidentes),
cleaned AS (
    SELECT fase_dia, lim_velocidade, tp_pista,
        {", ".join(f"nullif({flag(name)}, '') AS {name}" for name in ROAD_FLAGS)}, raw AS member
    FROM raw)
SELECT row_number() OVER (ORDER BY {_ROAD})::INT AS pk_condicao_via, {_ROAD},
    count(*) AS row_count, count(DISTINCT member) AS raw_members
FROM cleaned
GROUP BY {_ROAD}"""
