"""Helpers to read, annotate and select rows of a documents table with arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.sqltext import column
from milepost.runtime.scratch import stage_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Row limit for broadcasting a table of row keys and a few numeric columns (about 40 MB).
MAX_BROADCAST_KEYS = 250_000


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once, even when it is used in lambdas."""
    return F.transform(F.array(value), func)[0]


def row_key(*extra_columns: str) -> Column:
    """Return a 128-bit hash of a row's id, text and any ``extra_columns``.

    Ids may be null or duplicated, so this is the key used to join results back to their rows.
    """
    fields = F.struct(
        F.col("doc_id"), F.sha2("text", 256).alias("text"), *extra_columns
    )
    return F.unhex(F.substring(F.sha2(F.to_json(fields), 256), 1, 32))


def columns_except(docs: DataFrame, names: Iterable[str]) -> list[Column]:
    excluded = {name.lower() for name in names}
    return [column(name) for name in docs.columns if name.lower() not in excluded]


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Broadcast ``keys`` if ``row_count`` is small enough, to avoid shuffling the document text."""
    return F.broadcast(keys) if row_count <= MAX_BROADCAST_KEYS else keys


def replicate_rows(docs: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Replicate or drop rows of ``docs`` so that each ``key`` occurs the requested number of times.

    ``copy_counts`` has one row per ``row_key``, with its current count in ``docs`` (``holds``) and
    its target count (``copies``). Only keys where either differs from 1 are joined to the
    documents. Rows that share a key are all replaced by the one that sorts first as JSON.
    """
    changes, metrics = stage_with_metrics(
        copy_counts.filter("holds != 1 OR copies != 1").select(
            "row_key", "holds", "copies"
        ),
        keys=F.count("*"),
        shared=F.count_if(F.expr("holds > 1 AND copies > 0")),
    )
    keyed = docs.select(key.alias("row_key"), F.struct("*").alias("row"))
    joined = keyed.join(broadcast_if_small(changes, metrics["keys"]), "row_key", "left")
    retained = joined.fillna(1, ["holds", "copies"]).filter("copies > 0")
    unique_rows = retained.filter("holds = 1").select("row", "copies")
    if metrics["shared"]:
        first_row = F.min_by("row", F.to_json("row")).alias("row")
        deduplicated = (
            retained.filter("holds > 1").groupBy("row_key", "copies").agg(first_row)
        )
        unique_rows = unique_rows.unionByName(deduplicated.drop("row_key"))
    return unique_rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def keep_one_per_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per group.

    ``members`` holds each row's ``row_key``, ``group`` and ``kept`` flag. If several rows in a
    group are flagged, as happens when they share the smallest id, the smallest key breaks the tie.
    """
    key_counts = members.groupBy("group", "row_key", "kept").agg(
        F.count("*").alias("holds")
    )
    kept_keys = (
        key_counts.filter("kept")
        .groupBy("group")
        .agg(F.min("row_key").alias("row_key"))
    )
    partial_counts = key_counts.select(
        "row_key", "holds", F.lit(0).alias("copies")
    ).unionByName(
        kept_keys.select("row_key", F.lit(0).alias("holds"), F.lit(1).alias("copies"))
    )
    copy_counts = partial_counts.groupBy("row_key").agg(
        F.sum("holds").alias("holds"), F.max("copies").alias("copies")
    )
    return replicate_rows(docs, row_key(), copy_counts)
