"""DuckDB SQL equivalents of the exact profiling queries."""

from __future__ import annotations

from milepost.domains import DOMAINS, ROAD_ATTRIBUTES
from milepost.functions.duckdb_sql import (
    day,
    number,
    percentage,
    null_if_token,
    quote_literals,
    union,
)
from milepost.functions.text import NULL_TOKENS

_CELLS = union(
    f"""SELECT '{d.name}' AS dataset_name, row_id, reference_date, source_relative_path,
        unnest([{quote_literals(d.columns)}]) AS column_name, unnest([{", ".join(d.columns)}]) AS raw
    FROM {d.name}""" for d in DOMAINS
)
_COLUMN_NAMES = union(
    f"SELECT '{d.name}' AS dataset_name, unnest([{quote_literals(d.columns)}]) AS column_name"
    for d in DOMAINS
)

# CTEs that compute all profile metrics from the tables `names` (one row per column) and `cells`.
COLUMN_METRICS = f"""
parsed AS (SELECT *, {number("value")} AS x, {day("value")} AS d FROM cells),
figures AS (
    SELECT dataset_name, column_name, count(row_id) AS row_count,
        count(row_id) - count(value) AS null_count, count(value) AS non_null_count,
        {percentage("(count(row_id) - count(value))", "count(row_id)")} AS null_pct,
        count(DISTINCT value) AS distinct_count, count(x) AS numeric_count, count(d) AS date_count,
        CASE WHEN count(row_id) = 0 THEN 'string_or_categorical'
            WHEN count(x) * 10 >= count(row_id) * 9 THEN 'probably_numeric'
            WHEN count(d) * 10 >= count(row_id) * 9 THEN 'probably_datetime'
            ELSE 'string_or_categorical' END AS inferred_type,
        favg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
        quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM names LEFT JOIN parsed USING (dataset_name, column_name)
    GROUP BY dataset_name, column_name),
repeats AS (
    SELECT dataset_name, count(content) - count(DISTINCT content) AS duplicate_rows
    FROM (SELECT DISTINCT dataset_name FROM names)
    LEFT JOIN (
        SELECT dataset_name, list(value ORDER BY column_name) AS content
        FROM cells GROUP BY dataset_name, row_id) USING (dataset_name)
    GROUP BY dataset_name)"""

CELLS = f"names AS ({_COLUMN_NAMES}), cells AS (SELECT *, {null_if_token('raw')} AS value FROM ({_CELLS}))"
_PROFILE = f"WITH {CELLS}, {COLUMN_METRICS}"

ALL_COLUMN_METRICS = """
SELECT dataset_name, column_name, row_count, duplicate_rows, null_count, null_pct, distinct_count,
    inferred_type, numeric_count, mean, std, min_value, p25, p50, p75, max_value
FROM figures JOIN repeats USING (dataset_name)"""


def _rank_by_sql(metric: str) -> str:
    return f"row_number() OVER (PARTITION BY dataset_name ORDER BY {metric} DESC, column_name)::INT"


NULL_SUMMARY = f"""{_PROFILE}
SELECT dataset_name, column_name, null_count, null_pct, non_null_count, distinct_count,
    {_rank_by_sql("null_count")} AS rank_no
FROM figures"""

INFERRED_TYPES = f"""{_PROFILE}
SELECT dataset_name, column_name, row_count, numeric_count, date_count, inferred_type
FROM figures"""

NUMERIC_STATISTICS = f"""{_PROFILE}
SELECT dataset_name, column_name, numeric_count, mean, std, min_value, p25, p50, p75, max_value
FROM figures
QUALIFY max(numeric_count) OVER (PARTITION BY dataset_name) > 0"""

DATASET_OVERVIEW = f"""{_PROFILE}
SELECT dataset_name, row_count, count(*)::INT AS column_count, duplicate_rows,
    (count(*) FILTER (null_count > 0))::INT AS columns_with_nulls, max(null_pct) AS max_null_pct
FROM figures JOIN repeats USING (dataset_name)
GROUP BY dataset_name, row_count, duplicate_rows"""

COLUMNS_WITH_MOST_NULLS = f"""{_PROFILE}
SELECT dataset_name, {_rank_by_sql("null_count")} AS rank_no, column_name, null_count
FROM figures WHERE null_count > 0 QUALIFY rank_no <= 15"""

HIGHEST_CARDINALITY_COLUMNS = f"""{_PROFILE}
SELECT dataset_name, {_rank_by_sql("distinct_count")} AS rank_no, column_name, distinct_count
FROM figures QUALIFY rank_no <= 15"""

FOREIGN_FLAG_COUNTS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, value) AS rank_no, value, count(*) AS row_count
FROM (SELECT {null_if_token("ind_veic_estrangeiro", NULL_TOKENS)} AS value FROM tipo_veiculo)
GROUP BY value"""


def most_frequent_sql(condition: str) -> str:
    """Build SQL for each column's ten most frequent values in ``cells`` matching ``condition``."""
    return f"""
SELECT dataset_name, column_name,
    row_number() OVER (PARTITION BY dataset_name, column_name ORDER BY count(*) DESC, label)::INT
        AS rank_no,
    label AS value, count(*) AS row_count
FROM (SELECT *, coalesce(value, '<<NULL>>') AS label FROM cells WHERE {condition})
GROUP BY dataset_name, column_name, label
QUALIFY rank_no <= 10"""


def histograms_sql(condition: str) -> str:
    """Build SQL for 30-bin histograms of the numeric values in ``cells`` matching ``condition``."""
    return f"""
WITH numbers AS (
    SELECT dataset_name, column_name, {number("value")} AS x, count(*) AS n FROM cells
    WHERE {condition} GROUP BY ALL),
bounds AS (
    SELECT dataset_name, column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS low,
        max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM numbers WHERE x IS NOT NULL GROUP BY dataset_name, column_name),
bins AS (
    SELECT *, low + (bin_no - 1) * ((high - low) / 30) AS lower_edge,
        if(bin_no = 30, high, low + bin_no * ((high - low) / 30)) AS upper_edge
    FROM (SELECT *, unnest(range(1, 31))::INT AS bin_no FROM bounds))
SELECT dataset_name, column_name, bin_no, lower_edge, upper_edge,
    sum(if(x >= lower_edge AND (x < upper_edge OR bin_no = 30), n, 0))::BIGINT AS row_count
FROM bins JOIN numbers USING (dataset_name, column_name)
GROUP BY ALL"""


MOST_FREQUENT_VALUES = f"""WITH {CELLS}
SELECT * EXCLUDE (dataset_name) FROM ({most_frequent_sql("dataset_name = 'acidentes'")})"""

HISTOGRAMS = f"""WITH {CELLS}
SELECT * FROM ({histograms_sql("dataset_name IN ('acidentes', 'localidade')")})"""

DELIVERY_DRIFT = f"""WITH {CELLS},
shares AS (
    SELECT reference_date, column_name, value,
        dense_rank() OVER (ORDER BY reference_date) AS step,
        sum(count(*)) OVER (PARTITION BY reference_date, column_name) AS size,
        count(*) / size AS share,
        reference_date = min(reference_date) OVER (PARTITION BY column_name, value) AS is_new
    FROM cells
    WHERE dataset_name = 'acidentes'
        AND column_name IN ({quote_literals([*ROAD_ATTRIBUTES, "tp_acidente", "cond_meteorologica"])})
    GROUP BY reference_date, column_name, value),
moves AS (
    SELECT step, column_name, abs(sum(share)) AS moved
    FROM (SELECT step, column_name, value, share FROM shares
        UNION ALL SELECT step + 1, column_name, value, -share FROM shares)
    WHERE step > 1 GROUP BY step, column_name, value)
SELECT reference_date, column_name, size::BIGINT AS row_count,
    sum(if(value IS NULL, share, 0)) AS null_share, count(value) FILTER (is_new) AS new_values,
    distance
FROM shares
LEFT JOIN (SELECT step, column_name, sum(moved) / 2 AS distance FROM moves GROUP BY ALL)
    USING (step, column_name)
GROUP BY reference_date, column_name, size, distance"""
