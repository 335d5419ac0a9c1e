"""Equivalent DuckDB SQL for the individual job steps."""

from __future__ import annotations

from milepost.cleaning.duckdb_sql import CLEANED_VICTIMS
from milepost.domains import DOMAINS, ROAD_ATTRIBUTES, ROAD_FLAGS, VICTIM_ATTRIBUTES
from milepost.functions.duckdb_sql import (
    bigint,
    day,
    null_if_empty_columns,
    flag,
    integer,
    number,
    same,
    union,
)
from milepost.plans.duckdb_sql import star_within_limits_sql, unresolved
from milepost.profiling.duckdb_sql import (
    CELLS,
    ALL_COLUMN_METRICS,
    DATASET_OVERVIEW,
    COLUMN_METRICS,
)
from milepost.quality.duckdb_sql import LIMIT_VIOLATIONS, key_violations_sql
from milepost.star.duckdb_sql import (
    FIRST_ROW_PER_ACCIDENT,
    LOCALITY_SELECT_LIST,
    STAR,
    VICTIM_FLAGS,
)
from milepost.star.model import DIMENSIONS, TABLES


def _flag_columns_sql(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{flag(name)} AS {name}" for name in columns)


def _key_lookup_sql(
    select_list: str, table: str, dimension: str, join_keys: tuple[str, ...]
) -> str:
    return f"""WITH {STAR}
    SELECT s.*, pk_{dimension}
    FROM (SELECT row_id, {select_list} FROM {table}) s
    LEFT JOIN dim_{dimension} d ON {same("s", "d", join_keys)}"""


def _published_row_counts_sql(condition: str) -> str:
    counts_sql = union(f"""SELECT '{table.name}' AS table_name, count(*) AS total_rows
        FROM {table.name}_fit WHERE NOT {unresolved(table)}""" for table in TABLES)
    return f"WITH {star_within_limits_sql(condition)} SELECT * FROM ({counts_sql})"


FILE_NAME_PARTS = r"""
SELECT row_id, regexp_extract(stem, '^(.*)_', 1) AS domain_name,
    string_split(stem, '_')[-1] AS reference_date
FROM (
    SELECT row_id, regexp_replace(string_split(source_relative_path, '/')[-1], '\.csv$', '') AS stem
    FROM acidentes)"""

NORMALIZED_ROAD_FLAGS = f"SELECT row_id, {_flag_columns_sql(ROAD_FLAGS)} FROM acidentes"

VEHICLE_NUMBERS = f"""
SELECT row_id, {bigint("num_acidente")} AS num_acidente,
    {number("qtde_veiculos")} AS count_as_number, {integer("qtde_veiculos")} AS count_as_integer
FROM tipo_veiculo"""

VICTIM_DATES = (
    f"SELECT row_id, data_acidente, {day('data_acidente')} AS data FROM vitimas"
)

VICTIM_CALENDAR = f"""
SELECT row_id, data, year(data)::INT AS ano, month(data)::INT AS mes,
    strftime(data, '%Y%m')::INT AS mes_ano, dayname(data) AS dia_semana
FROM ({VICTIM_DATES})"""

CLEANED_FLAGS = " UNION ALL BY NAME ".join(
    f"SELECT '{d.name}' AS table_name, row_id, {_flag_columns_sql(d.flags)} FROM {d.name}"
    for d in DOMAINS
)

SILVER_VICTIM_FLAGS = f"SELECT row_id, flag_obito, flag_ferido FROM ({CLEANED_VICTIMS})"
GOLD_VICTIM_FLAGS = f"SELECT row_id, {VICTIM_FLAGS} FROM vitimas"

RENAMED_LOCALITIES = """
SELECT row_id, chv_localidade AS localidade, ano_referencia AS ano_ref, mes_referencia AS mes_ref,
    regiao, uf, codigo_ibge AS cod_ibge, municipio, regiao_metropolitana, qtde_habitantes,
    frota_total, frota_circulante
FROM localidade"""

TYPED_LOCALITIES = f"SELECT {LOCALITY_SELECT_LIST} FROM localidade"

VICTIM_PROFILES = (
    f"SELECT DISTINCT {null_if_empty_columns(VICTIM_ATTRIBUTES)} FROM vitimas"
)
SORTED_VICTIM_PROFILES = f"""
SELECT row_number() OVER (ORDER BY profile) AS position, * FROM ({VICTIM_PROFILES}) profile"""

LOCALITY_KEYS = f"""WITH {STAR}
SELECT pk_localidade, localidade, ano_ref, mes_ref FROM dim_localidade"""

FIRST_ROW_PER_LOCALITY = """
SELECT * FROM localidade QUALIFY row_id = min(row_id) OVER (PARTITION BY chv_localidade)"""

VICTIM_DATE_KEYS = _key_lookup_sql(
    f"{day('data_acidente')} AS data", "vitimas", "tempo", ("data",)
)
ACCIDENT_LOCALITY_KEYS = _key_lookup_sql(
    "nullif(chv_localidade, '') AS localidade",
    "acidentes",
    "localidade",
    ("localidade",),
)
ACCIDENT_ROAD_KEYS = _key_lookup_sql(
    null_if_empty_columns(ROAD_ATTRIBUTES), "acidentes", "condicao_via", ROAD_ATTRIBUTES
)

INHERITED_DATES_AND_LOCALITIES = f"""
SELECT row_id, data_acidente AS data, nullif(chv_localidade, '') AS localidade
FROM tipo_veiculo v LEFT JOIN ({FIRST_ROW_PER_ACCIDENT}) a ON {same("v", "a", ["num_acidente"])}"""

ACCIDENT_FACT_LINEAGE = f"""WITH {STAR}
SELECT pk_fato_acidente, row_id, pk_localidade FROM fato_acidente"""

DUPLICATE_ROWS = (
    f"SELECT * EXCLUDE (columns_with_nulls, max_null_pct) FROM ({DATASET_OVERVIEW})"
)
COMPLETE_PROFILE = f"WITH {CELLS}, {COLUMN_METRICS} {ALL_COLUMN_METRICS}"
EXPORTED_OVERVIEW = DATASET_OVERVIEW

_KEY_PARTS = union(
    f"""SELECT '{dim.name}' AS table_name, {dim.key} AS surrogate_key, '{name}' AS column_name,
        {name}::VARCHAR AS value FROM {dim.name}"""
    for dim in DIMENSIONS
    for name in dim.natural_key
)
NATURAL_KEY_PARTS = f"WITH {STAR} SELECT * FROM ({_KEY_PARTS})"

CONSTRAINT_VIOLATIONS = f"""WITH {STAR}
SELECT * FROM ({key_violations_sql()})
UNION ALL SELECT * EXCLUDE (first_row_id) FROM ({LIMIT_VIOLATIONS})"""

FIRST_ACCIDENT_FACTS = f"""WITH {STAR}
SELECT * EXCLUDE (row_id, reference_date) FROM fato_acidente ORDER BY pk_fato_acidente LIMIT 5"""

_ROW_COUNTS = union(
    f"SELECT '{table.name}' AS table_name, count(*) AS total_rows FROM {table.name}"
    for table in TABLES
)
BUILT_ROW_COUNTS = f"WITH {STAR} SELECT * FROM ({_ROW_COUNTS})"

PUBLISHED_ROW_COUNTS = _published_row_counts_sql("true")
ROLLED_BACK_ROW_COUNTS = _published_row_counts_sql("reference_date < '20230701'")
