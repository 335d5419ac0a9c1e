"""Parse dates and derive calendar attributes. All results are independent of time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.sqltext import identifier, literal, literals

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Supported date format fields and the regex that validates each.
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "HH": r"(?:[01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}


def _format_pattern(date_format: str) -> str:
    tokens = re.split(f"({'|'.join(_FIELD_PATTERNS)})", date_format)
    return "".join(_FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens)


_ISO_DATE_PATTERN = literal(
    rf"^{_format_pattern('yyyy-MM-dd')}(?:[ T]{_format_pattern('HH:mm:ss')})?\z"
)


def parse_iso_date(name: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, dropping any valid time that follows a space or ``T``."""
    text = identifier(name)
    is_iso = f"{text} < ':' AND octet_length({text}) >= 10 AND {text} RLIKE {_ISO_DATE_PATTERN}"
    return F.expr(f"CASE WHEN {is_iso} THEN try_cast({text} AS DATE) END")


def parse_date(name: str, date_format: str) -> Column:
    """Parse a valid date in exactly this format. Characters outside its fields match literally."""
    fields = ("yyyy", "MM", "dd")
    if any(date_format.count(field) != 1 for field in fields):
        raise ValueError(
            f"Date format {date_format!r} must hold yyyy, MM and dd once each"
        )
    text = identifier(name)
    pattern = literal(rf"^{_format_pattern(date_format)}\z")
    parts = ", ".join(
        f"substr({text}, {date_format.index(f) + 1}, {len(f)})" for f in fields
    )
    return F.expr(
        f"CASE WHEN {text} RLIKE {pattern} THEN try_cast(concat_ws('-', {parts}) AS DATE) END"
    )


def parse_date_with_formats(name: str, formats: Sequence[str]) -> Column:
    """Parse a date using the first matching format."""
    return F.coalesce(*(parse_date(name, date_format) for date_format in formats))


def first_matching_format(name: str, formats: Sequence[str]) -> Column:
    return F.coalesce(
        *(F.when(parse_date(name, fmt).isNotNull(), fmt) for fmt in formats)
    )


def year_month(day: Column | str) -> Column:
    """Return the year and month as a ``yyyyMM`` integer, such as 202306."""
    return F.year(day) * 100 + F.month(day)


def month_index(day: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def weekday_name(day: Column | str) -> Column:
    """Return the full English weekday name.

    Avoids ``date_format``, which converts to a timestamp in the session time zone.
    """
    return F.get(F.expr(f"array({literals(WEEKDAY_NAMES)})"), F.weekday(day))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.date_sub(day, F.weekday(day))
