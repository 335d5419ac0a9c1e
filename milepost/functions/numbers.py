"""Parse numbers from string columns.

A plain cast is not sufficient: casting to ``double`` accepts ``1d`` and ``NaN`` and loses
precision on 17-digit identifiers, while casting to ``bigint`` rejects ``3.0`` and ``1e3``.

The expressions are deliberately short. Spark codegen compiles a whole projection into one method,
and the JVM does not JIT-compile methods over 8,000 bytes, which makes them several times slower.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.sqltext import identifier

# Capture groups: integer digits, fractional digits, exponent.
_NUMBER_PATTERN = r"\s*+[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\s*+\z"
_ZERO_PATTERN = rf"(?![^eE]*[1-9]){_NUMBER_PATTERN}"
_UP_TO_19_DIGITS_PATTERN = (
    rf"(?![^eE1-9]*+[1-9](?:\.?\d){{18}}[0.]*+[1-9]){_NUMBER_PATTERN}"
)
_PLAIN_INTEGER_PATTERN = r"\s*+[+-]?\d++\s*+\z"

# Maximum digit count that always fits each type. Lets nearly all values skip exact decimal parsing.
_SAFE_DIGITS = {"int": 9, "bigint": 18}


def _matches(text: str, pattern: str) -> str:
    return f"{text} RLIKE r'^{pattern}'"


def _is_digit(text: str) -> str:
    """Check for a single digit without a regex. This fast path covers most counts."""
    return f"octet_length({text}) = 1 AND {text} >= '0' AND {text} <= '9'"


def _is_short_integer(text: str, data_type: str) -> str:
    return _matches(text, rf"\d{{1,{_SAFE_DIGITS[data_type]}}}\z")


def _may_start_number(text: str) -> str:
    """Reject words early: every character that can start a number sorts before the colon."""
    return f"{text} < ':'"


def _is_number(text: str) -> str:
    is_finite = f"abs(try_cast({text} AS DOUBLE)) < double('inf')"
    return f"{_may_start_number(text)} AND {_matches(text, _NUMBER_PATTERN)} AND {is_finite}"


def may_be_number(name: str) -> Column:
    """Return a cheap prefilter that accepts all numbers and rejects most other strings."""
    return F.expr(_may_start_number(identifier(name)))


def as_number(name: str) -> Column:
    """Parse a finite decimal number as a double, with optional sign, exponent and padding."""
    text = identifier(name)
    return F.expr(
        f"CASE WHEN {_is_digit(text)} THEN double(try_cast({text} AS INT)) "
        f"WHEN {_is_number(text)} THEN try_cast({text} AS DOUBLE) + 0D END"
    )


def as_integer(name: str, data_type: str = "int") -> Column:
    """Parse an exact integer (``007``, ``3.0``, ``1e3``) that fits in ``int`` or ``bigint``.

    Such a value has at most 19 significant digits, so a decimal scale of 19 exposes any fractional
    part unless the value underflows to 0. Only an exact zero is allowed to parse as 0.
    """
    text = identifier(name)
    decimal = f"try_cast(try_cast({text} AS DECIMAL(38, 19)) AS STRING)"
    digits = f"""CASE
        WHEN octet_length({text}) = 1 OR {_is_short_integer(text, data_type)} THEN {text}
        WHEN {_matches(text, _ZERO_PATTERN)} THEN '0'
        WHEN {_matches(text, _UP_TO_19_DIGITS_PATTERN)}
        THEN trim(LEADING '0' FROM replace({decimal}, '.{"0" * 19}')) END"""
    return F.expr(f"try_cast({digits} AS {data_type})")


def as_plain_integer(name: str) -> Column:
    """Parse a 64-bit integer that has no decimal point or exponent."""
    text = identifier(name)
    return F.expr(
        f"CASE WHEN {_matches(text, _PLAIN_INTEGER_PATTERN)} THEN try_cast({text} AS BIGINT) END"
    )


def overflows(name: str, data_type: str) -> Column:
    """Check whether the string is an integer outside the range of ``int`` or ``bigint``.

    No numeric type can represent all such values, so the integer check inspects the digits. That
    check is long and rarely needed, so it is wrapped in a lambda, which Spark evaluates outside
    the generated method.
    """
    text = identifier(name)
    digits = f"length(trim(TRAILING '0' FROM regexp_replace(_text, r'^{_NUMBER_PATTERN}', '$1$2')))"
    int_digits = f"length(regexp_extract(_text, r'^{_NUMBER_PATTERN}', 1))"
    exponent = f"try_cast(concat(regexp_extract(_text, r'^{_NUMBER_PATTERN}', 3), '.0') AS DOUBLE)"
    out_of_range = f"try_cast(try_cast(_text AS DECIMAL(38, 0)) AS {data_type}) IS NULL"
    is_integer = f"{_is_number('_text')} AND {digits} > 0 AND {digits} <= {int_digits} + {exponent}"
    exceeds_safe_digits = f"octet_length({text}) > {_SAFE_DIGITS[data_type]}"
    has_exponent = f"contains({text}, 'e') OR contains({text}, 'E')"
    return F.expr(
        f"if({text} IS NULL OR NOT ({exceeds_safe_digits} OR {has_exponent}), false, "
        f"exists(array({text}), _text -> {is_integer} AND {out_of_range}))"
    )


def as_fixed_point(name: str, scale: int) -> Column:
    """Parse a number as an integer in ``10 ** -scale`` units, rounding half away from zero."""
    text = identifier(name)
    units = f"try_cast({text} AS DECIMAL(18, {scale})) * {10**scale}"
    return F.expr(
        f"CASE WHEN {_is_number(text)} "
        f"THEN if(try_cast({text} AS DOUBLE) = 0, 0, try_cast({units} AS BIGINT)) END"
    )


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded half-even to two decimals, or 0 if the ratio is null."""
    return F.coalesce(F.rint(ratio(numerator * 10000.0, denominator)) / 100, F.lit(0.0))
