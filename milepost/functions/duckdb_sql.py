"""DuckDB equivalents of the string parsing expressions.

Each package's ``duckdb_sql`` module provides plain SQL reference implementations of its queries,
without the scalability optimizations. The tests run both and compare the results.
"""

from __future__ import annotations

from collections.abc import Iterable

from milepost.functions.text import MISSING_TOKENS

_SPACE = r"[ \t\n\v\f\r]"
_ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"


def quote_literals(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def remove_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '{_SPACE}', '', 'g')"


def number(text: str) -> str:
    value = f"TRY_CAST({remove_whitespace(text)} AS DOUBLE)"
    pattern = rf"{_SPACE}*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?{_SPACE}*"
    is_number = f"regexp_full_match({text}, '{pattern}') AND isfinite({value})"
    return f"(CASE WHEN {is_number} THEN {value} END)"


def as_decimal(text: str) -> str:
    return f"TRY_CAST({remove_whitespace(text)} AS DECIMAL(38, 15))"


def integer(text: str, data_type: str = "INTEGER") -> str:
    return f"""(CASE WHEN regexp_full_match({text}, '[0-9]+') THEN TRY_CAST({text} AS {data_type})
        WHEN {number(text)} IS NOT NULL AND {as_decimal(text)} % 1 = 0
        THEN TRY_CAST({as_decimal(text)} AS {data_type}) END)"""


def bigint(text: str) -> str:
    return integer(text, "BIGINT")


def integers(names: Iterable[str], data_type: str = "INTEGER") -> str:
    return ", ".join(f"{integer(name, data_type)} AS {name}" for name in names)


def day(text: str) -> str:
    return f"""(CASE WHEN regexp_full_match({text}, '{_ISO_DATE_PATTERN}') AND {text} NOT LIKE '0000%'
        THEN TRY_CAST(left({text}, 10) AS DATE) END)"""


def flag(text: str) -> str:
    space = r"[\p{Z}\t\n\v\f\r\x{85}]+"
    return f"""(CASE upper(regexp_replace({text}, '^{space}|{space}$', '', 'g'))
        WHEN 'SIM' THEN 'True' WHEN 'NAO' THEN 'False' WHEN 'NÃO' THEN 'False'
        WHEN 'DESCONHECIDO' THEN '' WHEN 'NAO APLICAVEL' THEN 'NA' END)"""


def null_if_token(text: str, tokens: Iterable[str] = MISSING_TOKENS) -> str:
    return f"(CASE WHEN {text} NOT IN ({quote_literals(tokens)}) THEN {text} END)"


def null_if_empty_columns(names: Iterable[str]) -> str:
    return ", ".join(f"nullif({name}, '') AS {name}" for name in names)


def total(value: str) -> str:
    return f"coalesce(sum({value}), 0)::BIGINT"


def percentage(numerator: str, denominator: str) -> str:
    return f"coalesce(round_even({numerator} * 10000::DOUBLE / nullif({denominator}, 0), 0) / 100, 0)"


def same(left: str, right: str, keys: Iterable[str]) -> str:
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in keys
    )
