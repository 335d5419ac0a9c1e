"""Brute-force DuckDB reference queries for the analyses that have a unique correct result."""

from __future__ import annotations

from milepost.analytics.allocation import AGE_BANDS, GENDERS
from milepost.functions.duckdb_sql import (
    as_decimal,
    integer,
    number,
    quote_literals,
    total,
)
from milepost.history.duckdb_sql import CURRENT

_LATITUDE = number("latitude_acidente")
_LONGITUDE = number("longitude_acidente")
_LOCATED = f"""
located AS (
    SELECT *, round({as_decimal("latitude_acidente")} * 100000)::INT AS lat,
        round({as_decimal("longitude_acidente")} * 100000)::INT AS lon
    FROM accident
    WHERE abs({_LATITUDE}) <= 90 AND abs({_LONGITUDE}) <= 180
        AND ({_LATITUDE} != 0 OR {_LONGITUDE} != 0))"""

# Connected components, labelled by lowest node. `links` must be symmetric and include self-loops.
_COMPONENTS = """
reached(node, other) AS (
    SELECT a, b FROM links WHERE b <= a
    UNION SELECT a, other FROM links JOIN reached ON b = node WHERE other < a),
components AS (SELECT node, min(other) AS component FROM reached GROUP BY node)"""

DUPLICATE_CLUSTERS = rf"""WITH RECURSIVE {CURRENT}, {_LOCATED},
reports AS (
    SELECT row_id AS node, num_acidente, data, lat, lon,
        TRY_CAST(hora_acidente[1:2] AS INT) * 60 + TRY_CAST(hora_acidente[4:5] AS INT) AS minute
    FROM located WHERE regexp_full_match(hora_acidente, '([01]\d|2[0-3]):[0-5]\d')),
links AS MATERIALIZED (
    SELECT x.node AS a, y.node AS b FROM reports x JOIN reports y USING (data)
    WHERE abs(x.minute - y.minute) <= 30 AND abs(x.lat - y.lat) <= 100
        AND abs(x.lon - y.lon) <= 100),
{_COMPONENTS}
SELECT num_acidente, component AS cluster_id, count(*) OVER (PARTITION BY component) AS cluster_size
FROM reports JOIN components USING (node)
QUALIFY cluster_size > 1"""

BLACK_SPOTS = f"""WITH RECURSIVE {CURRENT}, {_LOCATED},
dense AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY y, x) AS node
    FROM (
        SELECT floor(lat / 200)::INT AS y, floor(lon / 200)::INT AS x, count(*) AS n,
            {total("killed")} AS killed
        FROM located GROUP BY y, x HAVING n >= 3)),
links AS MATERIALIZED (
    SELECT p.node AS a, q.node AS b
    FROM (SELECT node, x, unnest([y - 1, y, y + 1]) AS y FROM dense) p JOIN dense q USING (y)
    WHERE abs(p.x - q.x) <= 1),
{_COMPONENTS}
SELECT arg_min(y, node) AS cell_lat, arg_min(x, node) AS cell_lon, count(*) AS cells,
    {total("n")} AS accidents, {total("killed")} AS deaths
FROM dense JOIN components USING (node)
GROUP BY component"""

ALLOCATED_VICTIMS = f"""WITH RECURSIVE
answers AS MATERIALIZED (
    SELECT chv_localidade, if(faixa_idade IN ({quote_literals(AGE_BANDS)}), faixa_idade, NULL) AS band,
        if(genero IN ({quote_literals(GENDERS)}), genero, NULL) AS gender, sum(weight) AS people
    FROM (SELECT *, {integer("qtde_envolvidos")} AS weight FROM vitimas)
    WHERE chv_localidade IS NOT NULL AND weight > 0 GROUP BY ALL),
estimates(step, chv_localidade, faixa_idade, genero, estimate) AS (
    SELECT 0, chv_localidade, faixa_idade, unnest([{quote_literals(GENDERS)}]), 1::DOUBLE
    FROM (SELECT DISTINCT chv_localidade, unnest([{quote_literals(AGE_BANDS)}]) AS faixa_idade FROM answers)
    UNION ALL
    SELECT step + 1, chv_localidade, faixa_idade, genero, coalesce(sum(share), 0)
    FROM (
        SELECT e.*, people * estimate
            / sum(estimate) OVER (PARTITION BY a.chv_localidade, band, gender) AS share
        FROM estimates e
        LEFT JOIN answers a ON a.chv_localidade = e.chv_localidade
            AND coalesce(band, faixa_idade) = faixa_idade AND coalesce(gender, genero) = genero
        WHERE step < 20)
    GROUP BY step, chv_localidade, faixa_idade, genero)
SELECT e.chv_localidade, faixa_idade, genero, coalesce(people, 0)::BIGINT AS known_people,
    estimate AS estimated_people
FROM estimates e
LEFT JOIN answers a ON a.chv_localidade = e.chv_localidade
    AND band = faixa_idade AND gender = genero
WHERE step = 20"""
