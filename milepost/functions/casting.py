"""Cast string columns to the data types used in the warehouse."""

from __future__ import annotations

from pyspark.sql import Column

from milepost.functions.dates import parse_iso_date
from milepost.functions.numbers import as_integer, as_number
from milepost.functions.text import null_if_empty


def cast_text(name: str, data_type: str) -> Column:
    """Cast to ``string``, ``date``, ``double``, ``int`` or ``bigint``; empty strings are null."""
    match data_type:
        case "string":
            return null_if_empty(name)
        case "date":
            return parse_iso_date(name)
        case "double":
            return as_number(name)
        case "int" | "bigint":
            return as_integer(name, data_type)
    raise ValueError(f"Text can't be read as {data_type}")
