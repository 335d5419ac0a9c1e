"""DuckDB SQL equivalents of the reports."""

from __future__ import annotations

from milepost.functions.duckdb_sql import flag, integer, same, total
from milepost.history.duckdb_sql import CURRENT
from milepost.star.duckdb_sql import STAR

_DATE_AND_LOCALITY_JOINS = """
    LEFT JOIN dim_tempo USING (pk_tempo) LEFT JOIN dim_localidade USING (pk_localidade)"""

BY_MONTH_AND_REGION = f"""WITH {STAR}
SELECT mes_ano, regiao, count(*) AS fact_rows, {total("qtde_acidente")} AS accidents,
    {total("qtde_acid_com_obitos")} AS fatal_accidents, {total("qtde_envolvidos")} AS people,
    {total("qtde_obitos")} AS deaths
FROM fato_acidente {_DATE_AND_LOCALITY_JOINS}
GROUP BY mes_ano, regiao"""

LETHALITY_BY_ROAD = f"""WITH {STAR},
roads AS (
    SELECT fase_dia, lim_velocidade, tp_pista, {total("qtde_acidente")} AS accidents,
        {total("qtde_obitos")} AS deaths
    FROM fato_acidente LEFT JOIN dim_condicao_via USING (pk_condicao_via)
    GROUP BY fase_dia, lim_velocidade, tp_pista)
SELECT *, if(accidents > 0, 100 * deaths / accidents, NULL) AS deaths_per_100,
    deaths_per_100 / (
        SELECT 100 * sum(deaths) / sum(accidents) FROM roads
        HAVING sum(deaths) > 0 AND sum(accidents) > 0) AS relative_risk
FROM roads"""

VICTIM_OUTCOMES = f"""WITH {STAR}
SELECT grouping(faixa_idade, genero, tp_envolvido)::INT AS rolled_up, faixa_idade, genero,
    tp_envolvido, count(*) AS fact_rows, count(*) FILTER (flag_obito) AS death_rows,
    count(*) FILTER (flag_ferido) AS injury_rows
FROM fato_vitima LEFT JOIN dim_vitima USING (pk_vitima)
GROUP BY CUBE (faixa_idade, genero, tp_envolvido)
HAVING count(*) > 0"""

VEHICLE_MIX = f"""WITH {STAR},
types AS (
    SELECT ano, uf, tipo_veiculo, {total("qtde_veiculos")} AS vehicles,
        {total("if(ind_veic_estrangeiro = 'SIM', qtde_veiculos, 0)")} AS foreign_vehicles
    FROM fato_veiculo_acidente {_DATE_AND_LOCALITY_JOINS} LEFT JOIN dim_tipo_veiculo USING (pk_tipo_veiculo)
    GROUP BY ano, uf, tipo_veiculo)
SELECT *, if(sum(vehicles) OVER w > 0, vehicles / sum(vehicles) OVER w, NULL) AS vehicle_share
FROM types
WINDOW w AS (PARTITION BY ano, uf)"""

WEEKDAY_BY_PHASE = f"""WITH {STAR}
SELECT ano, dia_semana, {total("if(fase_dia = 'MADRUGADA', qtde_acidente, 0)")} AS madrugada,
    {total("if(fase_dia = 'MANHA', qtde_acidente, 0)")} AS manha,
    {total("if(fase_dia = 'TARDE', qtde_acidente, 0)")} AS tarde,
    {total("if(fase_dia = 'NOITE', qtde_acidente, 0)")} AS noite,
    {total("qtde_acidente")} - madrugada - manha - tarde - noite AS other_phase,
    {total("qtde_acidente")} AS accidents
FROM fato_acidente {_DATE_AND_LOCALITY_JOINS} LEFT JOIN dim_condicao_via USING (pk_condicao_via)
GROUP BY ano, dia_semana"""

DRILL_ACROSS = f"""WITH {STAR}
SELECT mes_ano, uf, {total("qtde_acidente")} AS accidents, {total("qtde_obitos")} AS deaths,
    count(pk_fato_vitima) AS victim_rows, count(*) FILTER (flag_obito) AS victim_death_rows,
    {total("qtde_veiculos")} AS vehicles
FROM (
    FROM fato_acidente UNION ALL BY NAME FROM fato_vitima
    UNION ALL BY NAME FROM fato_veiculo_acidente) {_DATE_AND_LOCALITY_JOINS}
GROUP BY mes_ano, uf"""

WIDE_ACCIDENTS = f"""WITH {CURRENT},
fleet AS (
    SELECT num_acidente, {total(integer("qtde_veiculos"))} AS vehicles,
        array_to_string(list_sort(list_distinct(list(nullif(tipo_veiculo, '')))), '|') AS types
    FROM vehicle GROUP BY num_acidente)
SELECT num_acidente, data, uf, municipio, coalesce(people, 0) AS people,
    coalesce(deaths, 0) AS deaths, coalesce(vehicles, 0) AS vehicles,
    coalesce(types, '') AS vehicle_types
FROM accident LEFT JOIN place USING (chv_localidade)
LEFT JOIN victim_totals USING (num_acidente) LEFT JOIN fleet USING (num_acidente)"""

_ROLLUP_LEVEL = "CASE grouping(regiao, uf) WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'country' END"
DEATH_RATES = f"""WITH {CURRENT},
counted AS (FROM place WHERE qtde_habitantes > 0 AND frota_total > 0),
sizes AS (
    SELECT {_ROLLUP_LEVEL} AS area_level, regiao, uf, {total("qtde_habitantes")} AS inhabitants,
        {total("frota_total")} AS fleet
    FROM counted GROUP BY ROLLUP (regiao, uf)),
tolls AS (
    SELECT year(data)::INT AS ano, {_ROLLUP_LEVEL} AS area_level, regiao, uf, count(*) AS accidents,
        {total("killed")} AS deaths
    FROM accident JOIN counted USING (chv_localidade)
    WHERE data IS NOT NULL GROUP BY ano, ROLLUP (regiao, uf))
SELECT t.*, inhabitants, fleet, 100000 * deaths / inhabitants AS deaths_per_100k,
    10000 * deaths / fleet AS deaths_per_10k_vehicles
FROM tolls t JOIN sizes s ON {same("t", "s", ["area_level", "regiao", "uf"])}"""

DEADLIEST_LOCALITIES = f"""WITH {CURRENT},
tolls AS (
    SELECT year(data)::INT AS ano, uf, chv_localidade, municipio, count(*) AS accidents,
        {total("killed")} AS deaths
    FROM accident JOIN place USING (chv_localidade)
    WHERE data IS NOT NULL GROUP BY ano, uf, chv_localidade, municipio)
SELECT ano, uf,
    row_number() OVER (PARTITION BY ano, uf ORDER BY deaths DESC, chv_localidade)::INT AS rank_no,
    chv_localidade, municipio, accidents, deaths
FROM tolls WHERE deaths > 0 QUALIFY rank_no <= 10"""

MONTHLY_TREND = f"""WITH {CURRENT},
months AS (
    SELECT uf, strftime(data, '%Y%m')::INT AS mes_ano, count(*) AS accidents,
        {total("killed")} AS deaths
    FROM accident LEFT JOIN place USING (chv_localidade)
    WHERE data IS NOT NULL GROUP BY uf, mes_ano)
SELECT m.uf, m.mes_ano, m.accidents, m.deaths,
    {total("if(e.mes_ano = m.mes_ano - 100, e.accidents, 0)")} AS accidents_year_before,
    {total("if(e.mes_ano > m.mes_ano - 100, e.deaths, 0)")} AS deaths_12_months
FROM months m JOIN months e ON {same("m", "e", ["uf"])} AND e.mes_ano <= m.mes_ano
GROUP BY m.uf, m.mes_ano, m.accidents, m.deaths"""

_FATALITY_AGGREGATES = """count(*) AS accidents, count(*) FILTER (killed > 0) AS fatal_accidents,
    fatal_accidents / accidents AS fatal_share"""

FATALITY_BY_ALCOHOL = f"""WITH {CURRENT},
motorists AS (
    SELECT num_acidente,
        CASE WHEN count(*) FILTER ({flag("susp_alcool")} = 'True') > 0 THEN 'suspected'
            WHEN count(*) FILTER ({flag("susp_alcool")} = 'False') = count(*) THEN 'not_suspected'
        END AS verdict
    FROM victim WHERE {flag("ind_motorista")} = 'True' GROUP BY num_acidente)
SELECT fase_dia, coalesce(verdict, 'unknown') AS alcohol, {_FATALITY_AGGREGATES}
FROM accident LEFT JOIN motorists USING (num_acidente)
GROUP BY fase_dia, alcohol"""

VEHICLE_TYPE_PAIRS = f"""WITH {CURRENT},
types AS (SELECT DISTINCT num_acidente, tipo_veiculo AS kind FROM vehicle WHERE tipo_veiculo != '')
SELECT a.kind AS type_a, b.kind AS type_b, {_FATALITY_AGGREGATES}
FROM types a JOIN types b USING (num_acidente) JOIN accident USING (num_acidente)
WHERE a.kind < b.kind
GROUP BY type_a, type_b"""
