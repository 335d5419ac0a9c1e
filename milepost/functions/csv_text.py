"""Split CSV text into fields, independently of its header.

Double-quoted fields may contain separators, line breaks or doubled quotes. Backslash is not an
escape character and values are not trimmed. The functions take and return Spark SQL strings, so
the separator can be a literal or a column and the result can be used inside a lambda. All regex
repetitions are possessive, which keeps matching linear on fields of any length.
"""

from __future__ import annotations

_INSIDE_QUOTES = '[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'\G("{_INSIDE_QUOTES}"(?=<sep>)|[^<sep>]*+)<sep>'
_OPENING_LINE = (
    rf'^(?:(?:"{_INSIDE_QUOTES}"|(?!")[^<sep>]*+)<sep>)*+"{_INSIDE_QUOTES}\z'
)
_CLOSING_LINE = rf'^{_INSIDE_QUOTES}"(?:<sep>|\r?\z)'
_RECORD = (
    rf'(?:(?:"{_INSIDE_QUOTES}")?+[^<sep>\n]*+<sep>)*+(?:"{_INSIDE_QUOTES}")?+[^\n]*+'
)


def _with_separator(pattern: str, separator: str) -> str:
    return rf"replace(r'{pattern}', '<sep>', concat(r'\Q', {separator}, r'\E'))"


def _without_carriage_return(record: str) -> str:
    return f"if(endswith({record}, chr(13)), left({record}, length({record}) - 1), {record})"


def _raw_fields(record: str, separator: str) -> str:
    pattern = _with_separator(_FIELD, separator)
    return f"regexp_extract_all(concat({record}, {separator}), {pattern}, 1)"


def _occurrences(text: str, character: str) -> str:
    removed_bytes = (
        f"octet_length({text}) - octet_length(replace({text}, {character}, ''))"
    )
    return f"int(({removed_bytes}) div octet_length({character}))"


def split_fields(record: str, separator: str) -> str:
    """Split a record into an array of unquoted fields."""
    body = _without_carriage_return(record)
    unquoted = """if(raw LIKE '"%"', replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return (
        f"""if(contains({record}, '"'), """
        f"transform({_raw_fields(body, separator)}, raw -> {unquoted}), "
        f"split({body}, {_with_separator('<sep>', separator)}))"
    )


def field_count(record: str, separator: str) -> str:
    """Count the fields ``split_fields`` would return, without splitting unquoted records."""
    fields = _raw_fields(_without_carriage_return(record), separator)
    return f"""if(contains({record}, '"'), size({fields}), {_occurrences(record, separator)} + 1)"""


def is_blank(line: str) -> str:
    return f"{line} IN ('', chr(13))"


def has_unpaired_quote(line: str) -> str:
    return _occurrences(line, """'"'""") + " % 2 = 1"


def opens_quoted_field(line: str, separator: str) -> str:
    """Check whether the line, parsed as the start of a record, ends inside a quoted field."""
    return f"{line} RLIKE {_with_separator(_OPENING_LINE, separator)}"


def closes_quoted_field(line: str, separator: str) -> str:
    """Check whether the line, parsed as the continuation of a quoted field, properly closes it."""
    return f"{line} RLIKE {_with_separator(_CLOSING_LINE, separator)}"


def split_records(document: str, separator: str) -> str:
    """Split a CSV document stored in one value into an array of records, including the header."""
    records = (
        f"regexp_extract_all({document}, {_with_separator(_RECORD, separator)}, 0)"
    )
    return f"filter({records}, piece -> NOT {is_blank('piece')})"
