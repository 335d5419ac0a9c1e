"""DuckDB SQL equivalents of the data quality audits."""

from __future__ import annotations

from milepost.domains import COLUMN_TYPES
from milepost.functions.duckdb_sql import (
    bigint,
    day,
    as_decimal,
    integer,
    number,
    quote_literals,
    total,
    union,
)
from milepost.history.duckdb_sql import CURRENT
from milepost.profiling.duckdb_sql import CELLS
from milepost.quality.limits import Limit, limits_of
from milepost.star.duckdb_sql import EARLY_DIMENSIONS, dimensions, facts
from milepost.star.model import FACTS, TABLES


def violates_limit_sql(limit: Limit) -> str:
    column = limit.field.source
    if limit.rule == "length":
        return (
            f"coalesce(length(rtrim({column}, ' ')) > {limit.field.max_length}, false)"
        )
    return f"""(CASE WHEN {integer(column, limit.field.data_type)} IS NOT NULL THEN false
        ELSE {number(column)} IS NOT NULL AND coalesce({as_decimal(column)} % 1 = 0, true) END)"""


def limit_violations_sql(suffix: str = "") -> str:
    return union(
        f"""SELECT '{limit.domain}' AS table_name, '{limit.field.source}' AS column_name,
            '{limit.rule}' AS rule, count(*) AS violations, min(row_id) AS first_row_id
        FROM {limit.domain}{suffix} WHERE {violates_limit_sql(limit)}"""
        for limit in limits_of(TABLES)
    )


def key_violations_sql(suffix: str = "") -> str:
    primary_key_queries = (
        f"""SELECT '{table.name}' AS table_name, '{table.key}' AS column_name,
            'primary_key' AS rule, count(*) - count(DISTINCT {table.key}) AS violations
        FROM {table.name}{suffix}""" for table in TABLES
    )
    foreign_key_queries = (
        f"""SELECT '{fact.name}', '{dimension.key}', 'foreign_key', count({dimension.key})
        FROM {fact.name}{suffix} ANTI JOIN {dimension.name}{suffix} USING ({dimension.key})"""
        for fact in FACTS
        for dimension in fact.dimensions
    )
    natural_key_query = f"""SELECT 'dim_localidade', 'localidade', 'natural_key',
        count(*) - count(DISTINCT [localidade]) FROM dim_localidade{suffix}"""
    return union([*primary_key_queries, *foreign_key_queries, natural_key_query])


LIMIT_VIOLATIONS = limit_violations_sql()

_NULL_KEYS = union(
    f"""SELECT '{fact.name}' AS table_name, '{key}' AS key_column, count(*) AS fact_rows,
        count(*) - count({key}) AS null_count FROM {fact.name}"""
    for fact in FACTS
    for key in fact.foreign_keys
)
NULL_KEY_COUNTS = f"""
WITH {EARLY_DIMENSIONS}, {facts(against="_early")}
SELECT *, max(null_count) OVER (PARTITION BY table_name) = 0 AS table_passed FROM ({_NULL_KEYS})"""

UNRESOLVED_VALUES = union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, used::VARCHAR AS value,
        count(*) AS row_count, min(row_id) AS first_row_id
    FROM (SELECT row_id, {value_sql} AS used FROM {table})
    ANTI JOIN (SELECT {value_sql} AS known FROM {lookup_table}) ON used IS NOT DISTINCT FROM known
    GROUP BY used"""
    for table, column, value_sql, lookup_table in [
        ("acidentes", "chv_localidade", "nullif(chv_localidade, '')", "localidade"),
        ("vitimas", "chv_localidade", "nullif(chv_localidade, '')", "localidade"),
        ("vitimas", "data_acidente", day("data_acidente"), "acidentes"),
    ]
)

COERCION_LOSSES = f"""WITH {CELLS},
texts AS (
    SELECT dataset_name, column_name, value, count(*) AS n,
        CASE WHEN column_name = 'data_acidente' THEN {day("value")} IS NULL
            WHEN column_name IN ('num_acidente', 'qtde_habitantes') OR column_name LIKE 'frota%'
            THEN {bigint("value")} IS NULL
            ELSE {integer("value")} IS NULL END AS lost
    FROM cells WHERE value IS NOT NULL GROUP BY dataset_name, column_name, value)
SELECT dataset_name AS table_name, column_name, {total("n")} AS present_count,
    {total("if(lost, n, 0)")} AS lost_count, count(*) FILTER (lost) AS lost_distinct,
    first(value ORDER BY n DESC, value) FILTER (lost) AS top_lost_value
FROM names LEFT JOIN texts USING (dataset_name, column_name)
WHERE column_name IN ({quote_literals(COLUMN_TYPES)})
GROUP BY dataset_name, column_name"""

LOCALITY_FANOUT = f"""WITH {dimensions()},
versions AS (SELECT localidade, count(*) AS versions FROM dim_localidade GROUP BY ALL),
accidents AS (
    SELECT nullif(chv_localidade, '') AS key, count(*) AS n,
        {total(integer("qtde_obitos"))} AS deaths
    FROM acidentes GROUP BY key),
victims AS (SELECT nullif(chv_localidade, '') AS key, count(*) AS n FROM vitimas GROUP BY key)
SELECT localidade, versions, coalesce(a.n, 0) AS accident_rows, coalesce(v.n, 0) AS victim_rows,
    accident_rows * (versions - 1) AS extra_accident_facts,
    victim_rows * (versions - 1) AS extra_victim_facts,
    coalesce(deaths, 0) * (versions - 1) AS extra_deaths
FROM versions
LEFT JOIN accidents a ON a.key IS NOT DISTINCT FROM localidade
LEFT JOIN victims v ON v.key IS NOT DISTINCT FROM localidade
WHERE versions > 1"""

ORPHANS = f"""
WITH children AS (
    SELECT 'vitimas' AS table_name, row_id, num_acidente FROM vitimas
    UNION ALL SELECT 'tipo_veiculo', row_id, num_acidente FROM tipo_veiculo),
unmatched AS (
    SELECT *, {bigint("num_acidente")} AS n FROM children ANTI JOIN acidentes USING (num_acidente))
SELECT table_name, row_id, num_acidente,
    CASE WHEN num_acidente IS NULL THEN 'no_number' WHEN meant IS NULL THEN 'no_accident'
        ELSE 'other_spelling' END AS reason,
    meant AS accident_row_id
FROM unmatched
LEFT JOIN (SELECT {bigint("num_acidente")} AS n, min(row_id) AS meant FROM acidentes GROUP BY n)
    USING (n)"""

VICTIM_MISMATCHES = f"""WITH {CURRENT},
compared AS (
    SELECT num_acidente, {integer("qtde_envolvidos")} AS stated_people, killed AS stated_deaths,
        people, deaths
    FROM accident LEFT JOIN victim_totals USING (num_acidente))
SELECT num_acidente,
    CASE WHEN people IS NULL THEN 'no_victims'
        WHEN stated_people IS NULL OR stated_deaths IS NULL THEN 'unreadable'
        WHEN stated_deaths != deaths THEN 'deaths_differ'
        WHEN stated_people != people THEN 'people_differ' END AS problem,
    stated_people, stated_deaths, coalesce(people, 0) AS victim_people,
    coalesce(deaths, 0) AS victim_deaths
FROM compared
WHERE problem IS NOT NULL"""
