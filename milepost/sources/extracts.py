"""Parse small CSV extracts stored one file per row, each with its own separator and encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions import csv_text
from milepost.functions.text import null_if_missing

# Replace invalid UTF-8 bytes with U+FFFD so that one corrupt file doesn't fail the whole job.
_DECODED = "if(lower(_encoding) = 'utf-8', make_valid_utf8(string(content)), decode(content, _encoding))"


def read_extract_fields(
    extracts: DataFrame,
    separator: Column | str = ";",
    encoding: Column | str = "utf-8",
    max_rows: int | None = None,
) -> DataFrame:
    """Parse the files in ``content``, identified by ``dataset_name``, into one row per field.

    ``separator`` and ``encoding`` can be constants or per-file columns. ``max_rows`` limits the
    output to each file's first records. Missing values become null, and records with more fields
    than the header are dropped. Parsing requires no shuffle.
    """
    with_format = extracts.withColumns(
        {"_separator": F.lit(separator), "_encoding": F.lit(encoding)}
    )
    records = csv_text.split_records(
        r"regexp_replace(_text, r'^\x{FEFF}', '')", "_separator"
    )
    fits_header = f"{csv_text.field_count('record', '_separator')} <= size(_header)"
    valid_records = f"filter(_records, (record, no) -> no > 0 AND {fits_header})"
    selected = (
        valid_records
        if max_rows is None
        else f"slice({valid_records}, 1, {max_rows:d})"
    )
    fields = (
        with_format.selectExpr("*", f"{_DECODED} AS _text")
        .selectExpr("*", f"{records} AS _records")
        .selectExpr(
            "*", f"{csv_text.split_fields('get(_records, 0)', '_separator')} AS _header"
        )
        .selectExpr("*", f"posexplode({selected}) AS (_record_no, _record)")
        .selectExpr("*", f"{csv_text.split_fields('_record', '_separator')} AS _fields")
        .selectExpr(
            "*", "inline(arrays_zip(_header, _fields)) AS (column_name, _value)"
        )
    )
    return fields.select(
        "dataset_name",
        (F.col("_record_no") + 1).alias("record_no"),
        "column_name",
        null_if_missing("_value").alias("value"),
    )
