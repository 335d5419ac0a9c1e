"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.frames import create_local_dataframe

# Names the operators use for output and intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "Kept",
        "score",
        "shard",
        "pii",
        "token_ids",
        "terms",
        "size",
        "n_words",
        "row",
        "row_key",
    ),
    *(
        "key",
        "bucket",
        "node",
        "group",
        "copies",
        "value",
        "kind",
        "payload",
        "_place",
        "a.b`c",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_prose(rng: random.Random, n_words: int) -> str:
    syllables = ("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vé", "wa", "an", "er")
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, source])`` rows."""
    padded_rows = ((*row, None)[:3] for row in rows)
    return create_local_dataframe(
        spark, padded_rows, "doc_id bigint, text string, source string"
    ).repartition(3)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank and very long texts, duplicate IDs and rows."""
    rng = random.Random(0)
    duplicate_text = random_prose(rng, 30)
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n", None),
        (4, random_prose(rng, 120_000), "b"),
        (5, duplicate_text, "a"),
        (5, duplicate_text, "a"),
        (6, "one", "b"),
        (6, "Two words 🚗 \x00", "b"),
        (None, duplicate_text, None),
        (None, random_prose(rng, 30), None),
        (-(2**63), random_prose(rng, 25), "é"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    conflicting_cols = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return docs.withColumns(
        conflicting_cols | {"tags": F.create_map(F.lit("k"), F.lit(1))}
    )


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, edge_case_rows()))


def sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
