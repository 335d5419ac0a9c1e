"""Null handling, yes/no flag normalization and length checks for string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.sqltext import identifier, literals

# Strings treated as null in CSV files: the pandas defaults, matched exactly.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Profiling also treats a single space as missing.
MISSING_TOKENS = (*NULL_TOKENS, " ")

# Display label for missing values in category lists.
MISSING_LABEL = "<<NULL>>"

# Maps raw yes/no flag values to stored values. All others, including "NAO INFORMADO", become null.
FLAG_VALUES = {
    "SIM": "True",
    "NAO": "False",
    "NÃO": "False",
    "DESCONHECIDO": "",
    "NAO APLICAVEL": "NA",
}


def null_if_token_sql(text: str, tokens: Sequence[str]) -> str:
    return f"if({text} IN ({literals(tokens)}), NULL, {text})" if tokens else text


def null_if_token(name: str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    return F.expr(null_if_token_sql(identifier(name), tokens))


def null_if_missing(name: str) -> Column:
    return null_if_token(name, MISSING_TOKENS)


def null_if_empty(name: str) -> Column:
    return null_if_token(name, [""])


def normalize_flag(name: str) -> Column:
    """Map a flag through ``FLAG_VALUES``, ignoring case and surrounding Unicode whitespace."""
    raw = identifier(name)
    cleaned = rf"upper(regexp_replace({raw}, r'(?U)^\s++|(?<!\s)\s++\z', ''))"
    lookup = f"map({literals(text for pair in FLAG_VALUES.items() for text in pair)})"
    # Nearly all values are already trimmed and uppercase, and hit the much cheaper first lookup.
    return F.expr(
        f"coalesce(try_element_at({lookup}, {raw}), try_element_at({lookup}, {cleaned}))"
    )


def exceeds_max_length(name: str, max_length: int) -> Column:
    """Check whether a string is too long for ``VARCHAR(max_length)``, ignoring trailing spaces."""
    text = identifier(name)
    is_too_long = (
        f"octet_length({text}) > {max_length} AND length(rtrim({text})) > {max_length}"
    )
    return F.expr(f"{text} IS NOT NULL AND {is_too_long}")


def holds(condition: Column) -> Column:
    """Return the condition with null results coalesced to false."""
    return F.coalesce(condition, F.lit(False))
