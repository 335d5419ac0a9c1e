"""Regex patterns and validation rules for locating PII in text.

The patterns use possessive quantifiers and never restart inside a run that just failed to match.
They match the same text as their naive forms, but in linear time and without recursion, regardless
of text length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.documents import evaluate_once, text_or_empty

BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# A candidate identifier is seven or more grouped digits, or a token containing a digit or an @.
CANDIDATE = "identifier"
# Java lookbehind steps by whole code points only if the pattern contains a non-BMP character.
_PLAIN = r"[\p{L}\p{N}" + "\U00010000&&[^0-9]]"
_REST_OF_GROUP = r"(?:[.-]?[0-9])*+(?![\p{L}\p{N}@_])"
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}])"
    rf"(?:\(?[0-9](?:[\x20().-]{{0,2}}[0-9]){{6}}{_REST_OF_GROUP}"
    rf"(?:[\x20().-]{{1,2}}[0-9]{_REST_OF_GROUP})*+"
    rf"|(?<!{_PLAIN}[._+/-])(?=(?:{_PLAIN}++[._+/-]?+)*+[0-9@])"
    r"[\p{L}\p{N}]++(?:[._@+/-][\p{L}\p{N}]++)*+)"
)
KINDS = (*BASE_PATTERNS, CANDIDATE)

_CONTEXT_CHARS = 48
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
_DOUBLED_DIGIT_SUMS = "0246813579"


def text_key() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def find_pii_mentions(docs: DataFrame) -> DataFrame:
    """Find the valid base matches in each distinct text, plus candidates that overlap none of them.

    A candidate is a run of seven or more digits, grouped by spaces, parentheses, dots or hyphens,
    or a token containing a digit or an ``@``. A token consists of letters and digits joined by
    single ``._@+/-`` characters, and may have any length.

    Returns ``text_key``, ``kind``, ``start`` and ``end`` (in code points, end exclusive),
    ``value``, and the context ``before`` and ``after`` it. Offsets are cumulative sums of lengths,
    so each text is split once per kind and never rescanned.
    """
    patterns = BASE_PATTERNS | {CANDIDATE: _CANDIDATE_PATTERN}
    splits = docs.filter(F.col("text").rlike("[0-9@]")).select(
        text_key().alias("text_key"),
        F.array(
            *(_split_on_matches(kind, pattern) for kind, pattern in patterns.items())
        ).alias("cuts"),
    )
    segments = splits.select("text_key", F.inline("cuts")).select(
        "text_key", "kind", F.posexplode("pieces").alias("place", "piece")
    )
    value = F.col("piece.value")
    matches = segments.filter(value.isNotNull()).select(
        "text_key",
        "kind",
        "place",
        (F.length("piece.before") + F.length(value)).alias("advance"),
        F.when(_is_valid(F.col("kind"), value), _with_context(value)).alias("found"),
    )
    offset_window = Window.partitionBy("text_key", "kind").orderBy("place")
    valid_matches = (
        matches.distinct()
        .repartition("text_key")
        .withColumn("end", F.sum("advance").over(offset_window))
        .filter(F.col("found").isNotNull())
        .select(
            "text_key",
            "kind",
            F.expr("end - length(found.value) AS start"),
            "end",
            "found.*",
        )
    )
    return _drop_overlapping_candidates(valid_matches)


def is_failed_base_match() -> Column:
    """Check whether a candidate has IP or card number format, implying it failed validation."""
    return F.col("value").rlike(
        r"^(?:[0-9]+(?:\.[0-9]+){3}|[0-9](?:[\x20-]?[0-9]){13,18})$"
    )


def _split_on_matches(kind: str, pattern: str) -> Column:
    """Split the text into matches with their surrounding gaps; the last segment is the remainder."""
    values = F.regexp_extract_all("text", F.lit(pattern), 0)
    segments = evaluate_once(
        F.split("text", pattern),
        lambda gaps: F.arrays_zip(gaps, values, F.slice(gaps, 2, F.size(gaps))),
    ).cast("array<struct<before: string, value: string, after: string>>")
    return F.struct(F.lit(kind).alias("kind"), segments.alias("pieces"))


def _with_context(value: Column) -> Column:
    before = F.substring("piece.before", -_CONTEXT_CHARS, _CONTEXT_CHARS)
    after = F.substring("piece.after", 1, _CONTEXT_CHARS)
    return F.struct(value.alias("value"), before.alias("before"), after.alias("after"))


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        .when(
            kind == "card",
            F.when(F.length(digits).between(14, 19), _passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(value.rlike("[0-9@]"))
    )


def _passes_luhn(digits: Column) -> Column:
    def to_checksum_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", _DOUBLED_DIGIT_SUMS)
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), to_checksum_term
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _drop_overlapping_candidates(mentions: DataFrame) -> DataFrame:
    is_base = F.col("kind") != CANDIDATE
    text_window = Window.partitionBy("text_key")
    last_end = F.max(F.when(is_base, F.col("end"))).over(text_window.orderBy("start"))
    next_start = F.min(F.when(is_base, F.col("start"))).over(
        text_window.orderBy(F.desc("start"))
    )
    overlaps = (last_end > F.col("start")) | (next_start < F.col("end"))
    marked = mentions.withColumn("overlapped", ~is_base & overlaps.eqNullSafe(True))
    return marked.filter(~F.col("overlapped")).drop("overlapped")
