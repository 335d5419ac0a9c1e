"""Parse and standardize dates in non-ISO formats."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.domains import Sources
from milepost.functions.dates import parse_iso_date, parse_date_with_formats
from milepost.operators.frames import stack
from milepost.operators.joins import is_broadcastable, skew_safe_join
from milepost.runtime.scratch import stage

logger = logging.getLogger(__name__)

_DAY = "data_acidente"
_FILE = "source_relative_path"

# Formats that agencies are known to use, in priority order.
KNOWN_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-ddTHH:mm:ss",
    "dd/MM/yyyy",
    "yyyyMMdd",
)

# When several field orders match a file equally well, the earliest one listed wins. The last is
# so rare that it must win outright, and a tie with it is not flagged as ambiguous.
_FIELD_ORDERS = (
    ("yyyy", "MM", "dd"),
    ("dd", "MM", "yyyy"),
    ("MM", "dd", "yyyy"),
    ("yyyy", "dd", "MM"),
)
_CANDIDATE_DATE_COLUMNS = {
    f"_reading_{i}": order for i, order in enumerate(_FIELD_ORDERS)
}

# Matches eight digits, or three groups with the same separator and the year first or last,
# followed by an optional time.
_DATE_PART_PATTERN = (
    r"^\s*+(\d{4}([\p{Punct} ])\d\d?\2\d\d?|\d\d?([\p{Punct} ])\d\d?\3\d{4}|\d{8})"
    r"(?:[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?)?\s*+\z"
)


@dataclass(frozen=True)
class DateParsingOptions:
    """Options for parsing non-ISO accident dates during a load.

    ``formats`` are tried in order. With ``guess``, each file's format is inferred from its values.
    ``month_first`` breaks the tie when a whole file matches both day-first and month-first.
    """

    formats: Sequence[str] = ()
    guess: bool = False
    month_first: bool = True

    def standardize(self, sources: Sources) -> Sources:
        """Convert parseable dates to ISO format. Format inference also adds ``file_format``.

        A load reads its sources many times, so rows with inferred dates are staged.
        """
        return {
            name: self._standardize(df) if _DAY in df.columns else df
            for name, df in sources.items()
        }

    def _standardize(self, df: DataFrame) -> DataFrame:
        if self.formats:
            df = standardize_dates(df, _DAY, self.formats)
        if not self.guess:
            return df
        parsed_df = guess_dates(df, _DAY, [_FILE], self.month_first)
        standardized_df = parsed_df.withColumn(
            _DAY, F.coalesce(F.col("data").cast("string"), _DAY)
        )
        return stage(standardized_df.select(*df.columns, "file_format"))


def describe_dates(sources: Sources) -> DataFrame:
    """Summarize standardized sources per file: the inferred ``file_format``, if any, and the number
    of non-empty dates that can't be parsed.
    """

    def select_dates(name: str, df: DataFrame) -> DataFrame:
        file_format = (
            F.col("file_format")
            if "file_format" in df.columns
            else F.expr("string(NULL)")
        )
        return df.select(
            F.lit(name).alias("domain"), _FILE, file_format.alias("file_format"), _DAY
        )

    dates_df = stack(
        select_dates(name, df) for name, df in sources.items() if _DAY in df.columns
    )
    unparseable_count = F.count_if((F.col(_DAY) != "") & parse_iso_date(_DAY).isNull())
    return dates_df.groupBy("domain", _FILE, "file_format").agg(
        unparseable_count.alias("unreadable_dates")
    )


def count_unparseable_dates(sources: Sources) -> dict[str, int]:
    """Count non-empty, unparseable dates by domain and log a warning for each affected domain."""
    affected_files = describe_dates(sources).filter("unreadable_dates > 0")
    worst_file = F.max_by(_FILE, "unreadable_dates")
    domain_totals = (
        affected_files.groupBy("domain")
        .agg(F.sum("unreadable_dates"), worst_file)
        .collect()
    )
    for row in domain_totals:
        logger.warning(
            "%s: %d days can't be read and count as unknown, most in %s", *row
        )
    return {domain: count for domain, count, _ in domain_totals}


def with_inferred_date(df: DataFrame, date_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` by parsing ``date_col`` with the first field order that gives a valid date."""
    parsed_date = F.coalesce(
        *(F.expr(_parse_date_sql(order)) for order in _FIELD_ORDERS)
    )
    return _with_date_layout(df, date_col).select(
        *df.columns, parsed_date.alias(output_col)
    )


def standardize_dates(
    df: DataFrame, date_col: str, formats: Sequence[str]
) -> DataFrame:
    """Convert values matching one of ``formats`` to ``yyyy-MM-dd``, leaving the rest unchanged."""
    return df.withColumn(
        date_col,
        F.coalesce(parse_date_with_formats(date_col, formats).cast("string"), date_col),
    )


def guess_dates(
    df: DataFrame, date_col: str, file_columns: Sequence[str], month_first: bool = False
) -> DataFrame:
    """Parse a string date column using formats inferred from each file's values.

    A value's layout is its separator and the position of its year. Within a file, each layout
    uses the field order that yields the most valid dates. For example, ``25/03/2023`` determines
    how ``04/03/2023`` in the same file is parsed, and any ISO dates mixed in are still parsed.
    Two-digit years are not supported. Day-first wins a tie with month-first unless
    ``month_first`` is set.

    Adds ``data`` (the parsed date), ``date_format`` (the row's format), ``file_format`` (the file's
    dominant format) and ``ambiguous`` (true if another order matches the layout equally well).
    """
    value_counts = stage(df.groupBy(*file_columns, date_col).count())
    date_lookup = stage(
        _with_candidate_dates(value_counts.select(date_col).distinct(), date_col)
    )

    def add_candidates(input_df: DataFrame) -> DataFrame:
        # Dates repeat, so parse each string once, unless timestamps make too many to broadcast.
        return (
            skew_safe_join(input_df, date_lookup, [date_col])
            if is_broadcastable(date_lookup)
            else _with_candidate_dates(input_df, date_col)
        )

    layout_keys = [*file_columns, "_mark", "_year_first"]
    match_counts_sql = ", ".join(
        f"sum(if({candidate} IS NULL, 0, count))"
        for candidate in _CANDIDATE_DATE_COLUMNS
    )
    match_counts = (
        add_candidates(value_counts)
        .groupBy(*layout_keys)
        .agg(F.expr(f"array({match_counts_sql}) AS _votes"))
    )
    layout_formats = stage(
        _infer_dominant_formats(match_counts, layout_keys, file_columns, month_first)
    )
    file_formats = layout_formats.select(*file_columns, "file_format").distinct()
    with_layout_df = skew_safe_join(
        add_candidates(df), layout_formats.drop("file_format"), layout_keys
    )
    with_formats_df = skew_safe_join(
        with_layout_df, file_formats, file_columns, keys_from=df
    )
    when_clauses = " ".join(
        f"WHEN {i} THEN {candidate}"
        for i, candidate in enumerate(_CANDIDATE_DATE_COLUMNS)
    )
    is_parsed = F.col("data").isNotNull()
    return with_formats_df.withColumn(
        "data", F.expr(f"CASE _order {when_clauses} END")
    ).select(
        *df.columns,
        "data",
        F.when(is_parsed, F.col("date_format")).alias("date_format"),
        "file_format",
        (is_parsed & F.col("ambiguous")).alias("ambiguous"),
    )


def _with_date_layout(df: DataFrame, date_col: str) -> DataFrame:
    separator = "substr(_day, if(_year_first, 5, -5), 1)"
    return (
        df.withColumn("_day", F.regexp_extract(date_col, _DATE_PART_PATTERN, 1))
        .withColumn("_year_first", F.col("_day").rlike(r"^\d{4}\D"))
        .withColumn(
            "_mark",
            F.expr(f"if({separator} >= '0' AND {separator} <= '9', '', {separator})"),
        )
    )


def _with_candidate_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Add the layout columns and one candidate date column per field order."""
    candidates = {
        name: F.expr(_parse_date_sql(order))
        for name, order in _CANDIDATE_DATE_COLUMNS.items()
    }
    return _with_date_layout(df, date_col).withColumns(candidates).drop("_day")


def _parse_date_sql(order: Sequence[str]) -> str:
    """Build SQL that parses ``_day`` using the given field order.

    Eight-digit values are only accepted if the year is plausible (1900 to 2099).
    """
    fields = ("yyyy", "MM", "dd")
    compact_parts = [
        f"substr(_day, {''.join(order).index(field) + 1}, {len(field)})"
        for field in fields
    ]
    delimited_parts = [
        f"substring_index(substring_index(_day, _mark, {order.index(field) + 1}), _mark, -1)"
        for field in fields
    ]
    return f"""try_cast(CASE
        WHEN _mark = '' AND {compact_parts[0]} >= '1900' AND {compact_parts[0]} < '2100'
        THEN concat_ws('-', {", ".join(compact_parts)})
        WHEN _mark != '' AND _year_first = {order[0] == "yyyy"} AND {delimited_parts[0]} != '0000'
        THEN concat_ws('-', {", ".join(delimited_parts)}) END AS DATE)"""


def _infer_dominant_formats(
    match_counts: DataFrame,
    layout_keys: Sequence[str],
    file_columns: Sequence[str],
    month_first: bool,
) -> DataFrame:
    max_count = F.array_max("_votes")
    common_order_counts = F.slice("_votes", 1, len(_FIELD_ORDERS) - 1)
    formats = F.array(
        *(F.array_join(F.lit(list(order)), "/") for order in _FIELD_ORDERS)
    )
    best_index = F.expr("int(array_position(_votes, array_max(_votes))) - 1")
    if month_first:
        day_first_index, month_first_index = (
            _FIELD_ORDERS.index((*f, "yyyy")) for f in (("dd", "MM"), ("MM", "dd"))
        )
        is_tie = (best_index == day_first_index) & (
            F.col("_votes")[month_first_index] == max_count
        )
        best_index = F.when(is_tie, month_first_index).otherwise(best_index)
    layout_formats = match_counts.filter(max_count > 0).select(
        *layout_keys,
        max_count.alias("_support"),
        best_index.alias("_order"),
        F.replace(F.get(formats, best_index), F.lit("/"), F.col("_mark")).alias(
            "date_format"
        ),
        (
            F.size(F.filter(common_order_counts, lambda count: count == max_count)) > 1
        ).alias("ambiguous"),
    )
    file_window = Window.partitionBy(*file_columns).orderBy(
        F.desc("_support"), "date_format"
    )
    dominant_format = F.first("date_format").over(file_window)
    return layout_formats.withColumn("file_format", dominant_format).drop("_support")
