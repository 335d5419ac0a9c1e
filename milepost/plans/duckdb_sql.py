"""DuckDB reference queries for the expected results of gold job test runs, without a table store."""

from __future__ import annotations

from collections.abc import Sequence

from milepost.domains import ACCIDENT_COUNTS, DOMAINS
from milepost.functions.duckdb_sql import (
    bigint,
    day,
    null_if_empty_columns,
    integers,
    same,
    total,
    union,
)
from milepost.history.duckdb_sql import CURRENT
from milepost.quality.duckdb_sql import violates_limit_sql
from milepost.quality.limits import limits_of
from milepost.star.duckdb_sql import (
    EARLY_DIMENSIONS,
    LOCALITY_SELECT_LIST,
    LOCALITY_ORDER,
    STAR,
    dimensions,
    facts,
    sources,
)
from milepost.star.model import DATE, DIMENSIONS, FACTS, LOCALITY, TABLES
from milepost.star.schema import Dimension, Fact, Table


def unresolved(table: Table) -> str:
    keys = table.foreign_keys if isinstance(table, Fact) else []
    return f"({' OR '.join(['false', *(f'{key} IS NULL' for key in keys)])})"


def _exceeds_limits_sql(domain: str, tables: Sequence[Table]) -> str:
    predicates = (
        violates_limit_sql(limit)
        for limit in limits_of(tables)
        if limit.domain == domain
    )
    return f"({' OR '.join(['false', *predicates])})"


def star_within_limits_sql(condition: str = "true") -> str:
    """Build the ``_fit`` CTEs from the rows that match ``condition`` and violate no limit."""
    valid_source_ctes = ", ".join(
        f"{d.name}_fit AS (FROM {d.name} WHERE {condition} AND NOT {_exceeds_limits_sql(d.name, TABLES)})"
        for d in DOMAINS
    )
    return f"{valid_source_ctes}, {dimensions('_fit')}, {facts('_fit')}"


def verdict(suffix: str, tables: Sequence[Table]) -> str:
    """Build the one-row CTE ``verdict<suffix>``, with ``published`` true if validation passes."""
    violation_queries = [
        f"SELECT 1 FROM {fact.name}{suffix} WHERE {unresolved(fact)}" for fact in FACTS
    ]
    violation_queries += [
        f"SELECT 1 FROM {d.name}{suffix} WHERE {_exceeds_limits_sql(d.name, tables)}"
        for d in DOMAINS
    ]
    return f"verdict{suffix} AS (SELECT count(*) = 0 AS published FROM ({union(violation_queries)}))"


def published_fact_keys_sql(suffix: str) -> str:
    return union(
        f"""SELECT '{fact.name}' AS table_name, {fact.key} AS pk_fato, num_acidente, pk_tempo,
            pk_localidade, {fact.foreign_keys[2]} AS pk_detalhe
        FROM {fact.name}{suffix} WHERE (FROM verdict{suffix})"""
        for fact in FACTS
    )


def _refresh_runs_sql(tables: Sequence[Table]) -> str:
    build_stats_sql = union(
        f"""SELECT {run_no} AS run_no, '{table.name}' AS table_name, count(*) AS built_rows,
            count(*) FILTER ({unresolved(table)}) AS null_key_rows,
            (FROM verdict{suffix}) AS published,
            {" + ".join(total(name) for name in table.columns if name.startswith("pk_"))} AS keys
        FROM {table.name}{suffix}"""
        for run_no, suffix in [(1, "_early"), (2, "")]
        for table in tables
    )
    return f"""{verdict("_early", tables)}, {verdict("", tables)}
    SELECT * EXCLUDE (keys),
        coalesce(last(if(published, built_rows, NULL) IGNORE NULLS) OVER w, 0) AS stored_rows,
        coalesce(last(if(published, keys, NULL) IGNORE NULLS) OVER w, 0) AS key_sum
    FROM ({build_stats_sql})
    WINDOW w AS (PARTITION BY table_name ORDER BY run_no)"""


FULL_REFRESH_RUNS = (
    f"WITH {EARLY_DIMENSIONS}, {facts('_early')}, {STAR}, {_refresh_runs_sql(TABLES)}"
)

FACTS_REFRESH_RUNS = f"""
WITH {EARLY_DIMENSIONS}, {facts("_early")}, {facts(against="_early")}, {_refresh_runs_sql(FACTS)}"""

APPENDED_FACT_KEYS = f"""
WITH {EARLY_DIMENSIONS},
{sources("_1", "reference_date < '20220701'")},
{sources("_2", "reference_date >= '20220701' AND reference_date < '20230701'")},
{sources("_3", "reference_date >= '20230701'")},
{facts("_1", against="_early")}, {verdict("_1", FACTS)},
{facts("_2", against="_early", parents="_early")}, {verdict("_2", FACTS)},
{facts("_3", against="_early", parents="")}, {verdict("_3", FACTS)}
SELECT * EXCLUDE (batch)
    REPLACE (row_number() OVER (PARTITION BY table_name ORDER BY batch, pk_fato) AS pk_fato)
FROM ({union(f"SELECT {batch_no} AS batch, * FROM ({published_fact_keys_sql(f'_{batch_no}')})" for batch_no in "123")})"""

FACTS_BY_DELIVERY = f"""WITH {STAR}
SELECT row_number() OVER (ORDER BY reference_date, row_id, pk_localidade) AS pk_fato_acidente,
    row_id, reference_date, * EXCLUDE (pk_fato_acidente, row_id, reference_date)
FROM fato_acidente
WHERE pk_tempo IS NOT NULL AND pk_localidade IS NOT NULL AND pk_condicao_via IS NOT NULL"""

_COLUMN_COUNTS = union(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS total_rows,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count
    FROM {table.name} WHERE NOT {unresolved(table)}"""
    for table in TABLES
    for name in table.columns
)
EXPORTED_COLUMN_COUNTS = f"WITH {STAR} SELECT * FROM ({_COLUMN_COUNTS})"

_OUTCOMES = union(
    [
        *(f"""SELECT '{d.name}' AS table_name, 'limit' AS outcome, row_id
            FROM {d.name} ANTI JOIN {d.name}_fit USING (row_id)""" for d in DOMAINS),
        *(f"""SELECT '{f.domain}', if({unresolved(f)}, 'null_key', 'loaded'), row_id
            FROM {f.name}_fit""" for f in FACTS),
        "SELECT 'localidade', 'loaded', row_id FROM localidade_fit",
    ]
)
QUARANTINE_OUTCOMES = f"""WITH {star_within_limits_sql()}
SELECT table_name, outcome, count(DISTINCT row_id) AS source_rows, min(row_id) AS first_row_id,
    CASE WHEN outcome != 'loaded' THEN 0
        WHEN table_name = 'localidade' THEN (SELECT count(*) FROM dim_localidade_fit)
        ELSE count(*) END AS gold_rows
FROM ({_OUTCOMES})
GROUP BY table_name, outcome"""

ADMISSION_STATUS = """
SELECT row_id, chv_localidade, reference_date,
    CASE WHEN arrived IS NULL THEN 'waiting' WHEN arrived <= reference_date THEN 'loaded'
        ELSE 'replayed' END AS status,
    if(arrived IS NULL, NULL, greatest(arrived, reference_date)) AS loaded_in
FROM acidentes
LEFT JOIN (
    SELECT nullif(chv_localidade, '') AS key, min(reference_date) AS arrived
    FROM localidade GROUP BY key) ON nullif(chv_localidade, '') IS NOT DISTINCT FROM key"""


def _merged_accidents_sql(condition: str) -> str:
    return f"""
    SELECT num_acidente, row_id, reference_date, chv_localidade,
        {day("data_acidente")} AS data_acidente, {integers(ACCIDENT_COUNTS)},
        min(reference_date) OVER (PARTITION BY num_acidente) AS first_delivery
    FROM acidentes WHERE num_acidente IS NOT NULL AND {condition}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY num_acidente)"""


MERGED_ACCIDENTS = _merged_accidents_sql("true")

ACCIDENTS_AFTER_WITHDRAWAL = f"""
WITH withdrawn AS (SELECT DISTINCT reference_date FROM acidentes ORDER BY 1 DESC LIMIT 1 OFFSET 1)
SELECT o.num_acidente,
    CASE WHEN n.row_id IS NULL THEN 'deleted' WHEN n.row_id = o.row_id THEN 'kept'
        ELSE 'restored' END AS outcome,
    o.row_id AS old_row_id, n.* EXCLUDE (num_acidente)
FROM ({MERGED_ACCIDENTS}) o
LEFT JOIN ({_merged_accidents_sql("reference_date NOT IN (FROM withdrawn)")}) n USING (num_acidente)"""

MERGED_VICTIMS = f"""WITH {CURRENT}
SELECT row_id, num_acidente, reference_date, tp_envolvido, gravidade_lesao,
    {integers(["qtde_envolvidos", "qtde_obitos"])}
FROM victim"""

UPSERTED_LOCALITY_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY added_in, {LOCALITY_ORDER})::INT AS pk_localidade, *
FROM (
    SELECT {LOCALITY_SELECT_LIST}, min(reference_date[1:4]) AS added_in
    FROM localidade GROUP BY ALL)"""


def _export_counts_sql(table: Table) -> str:
    first_run_sql = (
        "if(reference_date < '20230701', 1, 2)" if isinstance(table, Fact) else "1"
    )
    key_sum_sql = " + ".join(
        f"{name}::BIGINT" for name in table.columns if name.startswith("pk_")
    )
    null_count_sql = " + ".join(f"({name} IS NULL)::INT" for name in table.columns)
    published_sql = f"""SELECT * REPLACE (row_number() OVER (ORDER BY {table.key}) AS {table.key})
        FROM {table.name}_fit WHERE NOT {unresolved(table)}"""
    return f"""
    SELECT run_no::INT AS run_no, '{table.name}' AS table_name,
        count(*) FILTER (first_run = run_no) AS sent_rows, count(first_run) AS stored_rows,
        {total("keys")} AS key_sum, {total("n_nulls")} AS null_count
    FROM range(1, 4) runs(run_no)
    LEFT JOIN (
        SELECT {first_run_sql} AS first_run, {key_sum_sql} AS keys, {null_count_sql} AS n_nulls FROM ({published_sql})
    ) ON first_run <= run_no
    GROUP BY run_no"""


APPENDED_EXPORTS = f"""WITH {star_within_limits_sql()}
SELECT unnest(['database', 'catalog']) AS target, * FROM ({union(map(_export_counts_sql, TABLES))})"""


def _row_contents_sql(table: Table, suffix: str) -> str:
    """Build a query that serializes each row, replacing foreign keys with dimension attributes."""
    dims = table.dimensions if isinstance(table, Fact) else ()
    value_cols = [
        name for tbl in (table, *dims) for name in tbl.columns if name[:3] != "pk_"
    ]
    joins = " ".join(f"LEFT JOIN {dim.name}{suffix} USING ({dim.key})" for dim in dims)
    content_sql = ", ".join([*value_cols, *(f"{dim.key} IS NULL" for dim in dims)])
    return f"""
    SELECT '{table.name}' AS table_name, {"mes_ano" if dims else "NULL::INT"} AS mes_ano,
        json_array({content_sql})::VARCHAR AS content, {suffix == ""} AS is_new,
        {"NULL::INT" if dims else table.key} AS member_key
    FROM {table.name}{suffix} {joins}"""


RELEASE_DIFFERENCES = f"""WITH {EARLY_DIMENSIONS}, {facts("_early")}, {STAR}
SELECT table_name, mes_ano, {total("o")} AS old_rows, {total("n")} AS new_rows,
    {total("greatest(n - o, 0)")} AS added_rows, {total("greatest(o - n, 0)")} AS removed_rows,
    count(*) FILTER (moved) AS rekeyed_rows
FROM (
    SELECT table_name, mes_ano, count(*) FILTER (NOT is_new) AS o, count(*) FILTER (is_new) AS n,
        min(member_key) != max(member_key) AS moved
    FROM ({union(_row_contents_sql(table, suffix) for table in TABLES for suffix in ("_early", ""))})
    GROUP BY table_name, mes_ano, content)
GROUP BY ALL"""


def _batched(domain: str) -> str:
    """Build a CTE of a domain's rows within limits, each with a label that sorts in batch order."""
    is_late = f"{domain == 'vitimas'} AND source_relative_path = max(source_relative_path) OVER ()"
    return f"""{domain}_batched AS (
        FROM (SELECT *, CASE WHEN {is_late} THEN '2' WHEN reference_date < '20230701' THEN '0'
            ELSE '1' || reference_date END AS batch FROM {domain})
        WHERE NOT {_exceeds_limits_sql(domain, TABLES)})"""


def _incremental_dimension_sql(dimension: Dimension, select_list: str) -> str:
    order_by = ", ".join(field.name for field in dimension.attributes)
    return f"""{dimension.name} AS (
        SELECT row_number() OVER (ORDER BY since, {order_by})::INT AS {dimension.key}, *
        FROM (SELECT {select_list}, min(batch) AS since FROM {dimension.domain}_batched GROUP BY ALL))"""


def _appended_fact_keys_sql(fact: Fact) -> str:
    detail_dim = fact.dimensions[2]
    joins = " ".join(
        f"JOIN {d.name} ON {same('s', d.name, d.natural_key)} AND {d.name}.since <= batch"
        for d in fact.dimensions
    )
    return f"""
    SELECT '{fact.name}' AS table_name,
        row_number() OVER (ORDER BY batch, row_id, pk_localidade) AS pk_fato, num_acidente,
        pk_tempo, pk_localidade, {detail_dim.key} AS pk_detalhe
    FROM (
        SELECT batch, row_id, {bigint("num_acidente")} AS num_acidente,
            {day("data_acidente")} AS data, nullif(chv_localidade, '') AS localidade,
            {null_if_empty_columns(detail_dim.natural_key)}
        FROM {"vehicles" if fact.parent else f"{fact.domain}_batched"}) s {joins}"""


_MEMBER_EXPRESSIONS = {
    DATE: f"{day('data_acidente')} AS data",
    LOCALITY: LOCALITY_SELECT_LIST,
}
QUARTERLY_FACT_KEYS = f"""
WITH {", ".join(_batched(domain.name) for domain in DOMAINS)},
{", ".join(_incremental_dimension_sql(dim, _MEMBER_EXPRESSIONS.get(dim) or null_if_empty_columns(dim.natural_key)) for dim in DIMENSIONS)},
vehicles AS (
    SELECT v.*, a.data_acidente, a.chv_localidade
    FROM tipo_veiculo_batched v
    LEFT JOIN (
        FROM acidentes_batched QUALIFY row_id = min(row_id) OVER (PARTITION BY num_acidente, batch)
    ) a ON {same("v", "a", ["num_acidente"])} AND a.batch <= v.batch
    QUALIFY row_number() OVER (PARTITION BY v.row_id ORDER BY a.row_id) = 1)
SELECT * FROM ({union(map(_appended_fact_keys_sql, FACTS))})"""
