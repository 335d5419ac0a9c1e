"""DuckDB SQL equivalents of the history queries."""

from __future__ import annotations

from milepost.domains import ACCIDENTS, LOCALITY_COUNTS
from milepost.functions.duckdb_sql import day, integer, integers, total

# CTEs for the latest accident and locality rows, and each accident's latest victims and vehicles.
CURRENT = f"""
accident AS (
    SELECT *, {day("data_acidente")} AS data, {integer("qtde_obitos")} AS killed
    FROM acidentes WHERE num_acidente IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY num_acidente)),
place AS (
    SELECT chv_localidade, regiao, uf, municipio, {integers(LOCALITY_COUNTS, "BIGINT")}
    FROM localidade WHERE chv_localidade IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY chv_localidade)),
victim AS (
    FROM vitimas WHERE num_acidente IS NOT NULL
    QUALIFY reference_date = max(reference_date) OVER (PARTITION BY num_acidente)),
vehicle AS (
    FROM tipo_veiculo WHERE num_acidente IS NOT NULL
    QUALIFY reference_date = max(reference_date) OVER (PARTITION BY num_acidente)),
victim_totals AS (
    SELECT num_acidente, {total(integer("qtde_envolvidos"))} AS people,
        {total(integer("qtde_obitos"))} AS deaths
    FROM victim GROUP BY num_acidente)"""

_TRACKED_COLUMNS = f"regiao, uf, municipio, {', '.join(LOCALITY_COUNTS)}"
LOCALITY_VERSIONS = f"""
WITH listing AS (
    SELECT chv_localidade, reference_date, regiao, uf, municipio, {integers(LOCALITY_COUNTS, "BIGINT")}
    FROM localidade WHERE chv_localidade IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY chv_localidade, reference_date)),
changed AS (
    FROM listing
    QUALIFY ({_TRACKED_COLUMNS}) IS DISTINCT FROM
        lag(({_TRACKED_COLUMNS})) OVER (PARTITION BY chv_localidade ORDER BY reference_date))
SELECT chv_localidade, row_number() OVER w::INT AS version_no, {_TRACKED_COLUMNS},
    reference_date AS valid_from, lead(reference_date) OVER w AS valid_to
FROM changed
WINDOW w AS (PARTITION BY chv_localidade ORDER BY reference_date)"""

LOCALITY_AS_OF = f"""
WITH listing AS (
    SELECT chv_localidade, row_id AS locality_row_id, {integer("ano_referencia")} AS ano_ref,
        {integer("mes_referencia")} AS mes_ref, {integers(LOCALITY_COUNTS, "BIGINT")}
    FROM localidade)
SELECT row_id, locality_row_id, ano_ref, mes_ref, qtde_habitantes, frota_total
FROM (SELECT row_id, chv_localidade, {day("data_acidente")} AS data FROM acidentes) a
LEFT JOIN listing l ON a.chv_localidade = l.chv_localidade AND mes_ref BETWEEN 1 AND 12
    AND ano_ref::BIGINT * 100 + mes_ref <= year(data) * 100 + month(data)
QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY ano_ref DESC, mes_ref DESC, locality_row_id DESC) = 1"""

DELIVERY_CHANGES = rf"""
WITH compared AS (
    SELECT *, lag(content) OVER (PARTITION BY num_acidente ORDER BY row_id) AS previous
    FROM (
        SELECT *, struct_pack({", ".join(ACCIDENTS.columns)}) AS content,
            if(regexp_full_match(reference_date, '\d{{8}}'),
                regexp_replace(reference_date, '(....)(..)(..)', '\1-\2-\3'), NULL) AS delivered
        FROM acidentes)),
classified AS (
    SELECT reference_date,
        CASE WHEN num_acidente IS NULL THEN 'unnumbered' WHEN previous IS NULL THEN 'new'
            WHEN previous IS NOT DISTINCT FROM content THEN 'repeated' ELSE 'corrected' END AS kind,
        if(kind = 'new', {day("delivered")} - {day("data_acidente")}, NULL) AS delay
    FROM compared)
SELECT reference_date, count(*) FILTER (kind = 'unnumbered') AS unnumbered_rows,
    count(*) FILTER (kind = 'new') AS new_rows,
    count(*) FILTER (kind = 'repeated') AS repeated_rows,
    count(*) FILTER (kind = 'corrected') AS corrected_rows,
    median(delay::DOUBLE) AS median_delay, max(delay)::INT AS max_delay
FROM classified
GROUP BY reference_date"""

RESTATED_MONTHS = f"""
WITH reported AS (
    SELECT num_acidente, row_id, reference_date AS sent, {integer("qtde_obitos")} AS killed,
        strftime({day("data_acidente")}, '%Y%m')::INT AS mes_ano
    FROM acidentes WHERE num_acidente IS NOT NULL),
known AS (
    SELECT *, row_number() OVER (
        PARTITION BY reference_date, num_acidente ORDER BY sent DESC, row_id DESC) = 1 AS stands
    FROM (SELECT DISTINCT reference_date FROM acidentes) JOIN reported ON sent <= reference_date),
totals AS (
    SELECT reference_date, mes_ano, count(*) FILTER (stands) AS accidents,
        {total("if(stands, killed, 0)")} AS deaths
    FROM known GROUP BY reference_date, mes_ano)
SELECT *, accidents - lag(accidents, 1, 0) OVER w AS accidents_change,
    deaths - lag(deaths, 1, 0) OVER w AS deaths_change
FROM totals
WINDOW w AS (PARTITION BY mes_ano ORDER BY reference_date)
QUALIFY accidents_change != 0 OR deaths_change != 0"""
