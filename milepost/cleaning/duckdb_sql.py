"""DuckDB reference implementations of the cleaning queries."""

from __future__ import annotations

from milepost.domains import DOMAINS, PEOPLE_COUNTS, VICTIM_ATTRIBUTES, VICTIMS
from milepost.functions.duckdb_sql import (
    day,
    null_if_empty_columns,
    flag,
    integers,
    number,
    union,
)

CLEANED_VICTIMS = f"""
SELECT *, coalesce(qtde_feridosilesos > 0, false) AS flag_ferido,
    coalesce(qtde_obitos > 0, false) AS flag_obito
FROM (
    SELECT row_id, num_acidente, {flag("ind_motorista")} AS ind_motorista,
        {flag("susp_alcool")} AS susp_alcool,
        {", ".join(f"{number(name)} AS {name}" for name in PEOPLE_COUNTS)}
    FROM vitimas)"""

FLAG_SPELLINGS = union(
    f"""SELECT '{domain.name}' AS table_name, '{name}' AS column_name, {name} AS raw_value,
        {flag(name)} AS clean_value, count(*) AS row_count
    FROM {domain.name} GROUP BY {name}"""
    for domain in DOMAINS
    for name in domain.flags
)

DISTINCT_TYPED_VICTIMS = f"""
SELECT min(row_id) AS row_id, arg_min(source_relative_path, row_id) AS source_relative_path,
    {", ".join(VICTIMS.columns)}, count(*) AS copies
FROM (
    SELECT row_id, source_relative_path, {day("data_acidente")} AS data_acidente,
        {null_if_empty_columns(["num_acidente", "chv_localidade", *VICTIM_ATTRIBUTES])}, {integers(PEOPLE_COUNTS)}
    FROM vitimas)
GROUP BY {", ".join(VICTIMS.columns)}"""

DATES_BY_KNOWN_FORMATS = rf"""
WITH shaped AS (
    SELECT row_id, data_acidente AS raw,
        regexp_replace(regexp_replace(raw, '^(\d\d)/(\d\d)/(\d{{4}})$', '\3-\2-\1'),
            '^(\d{{4}})(\d\d)(\d\d)$', '\1-\2-\3') AS iso
    FROM acidentes)
SELECT row_id, {day("iso")} AS data,
    CASE WHEN data IS NULL THEN NULL
        WHEN raw LIKE '% %' THEN 'yyyy-MM-dd HH:mm:ss'
        WHEN raw LIKE '%T%' THEN 'yyyy-MM-ddTHH:mm:ss'
        WHEN raw LIKE '%-%' THEN 'yyyy-MM-dd'
        WHEN raw LIKE '%/%' THEN 'dd/MM/yyyy'
        ELSE 'yyyyMMdd' END AS matched_format
FROM shaped"""
