"""Quote Spark SQL identifiers and literals. Source headers may contain any character."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a string literal, also escaping braces as Spark expands ``${...}`` before parsing."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def literals(values: Iterable[str]) -> str:
    return ", ".join(map(literal, values))


def literal_at_index(values: Iterable[str], index: str) -> str:
    """Return SQL that selects the string at a zero-based index."""
    return f"string(get(array({literals(values)}), {index}))"


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(identifier(name))
