"""Exact deduplication using an extendible hash index on shared storage.

A text's *key* is a hash of its normalized form. A directory maps key prefixes to buckets, and
doubles when an overflowing bucket needs one more bit to split (Fagin, Nievergelt, Pippenger and
Strong, 1979). Each bucket covers a key range and is processed by one task, which compares texts
with the same key byte for byte and chains hash collisions. No Python runs on the executors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.llm.documents import (
    keep_one_per_group,
    row_key,
    get_shuffle_partitions,
    text_or_empty,
)
from milepost.operators.frames import create_local_dataframe
from milepost.operators.joins import skew_safe_join
from milepost.runtime.filesystem import FileSystemPath, escape_glob
from milepost.runtime.scratch import scratch_path, stage, stage_with_metrics

KEY_BITS = 63
BUCKET_BYTES = 32 << 20

# Limit broadcast sizes: the directory has at most 2 ** 20 slots, and since bucket capacity is at
# least 2 ** -17 of the total bytes, at most 2 ** 17 keys can overflow a bucket.
_MAX_DEPTH = 20
_MAX_FULL_BUCKETS = 1 << 17
_ENTRY_BYTES = 64


def normalized_text() -> Column:
    """Collapse each run of ASCII whitespace to one space. Single spaces need no replacement."""
    return F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


class Bucket(NamedTuple):
    """A hash bucket for keys whose first ``depth`` bits equal ``prefix``."""

    depth: int
    prefix: int


@dataclass(frozen=True)
class BucketDirectory:
    """Buckets sorted by key that together cover the entire ``key_bits``-bit key space."""

    key_bits: int
    buckets: tuple[Bucket, ...] = (Bucket(0, 0),)

    @property
    def depth(self) -> int:
        return max(bucket.depth for bucket in self.buckets)

    def route(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column with the bucket id for each row's ``key``."""
        depth = self.depth
        slot_ranges = create_local_dataframe(
            df.sparkSession,
            (
                (
                    i,
                    prefix << (depth - local_depth),
                    ((prefix + 1) << (depth - local_depth)) - 1,
                )
                for i, (local_depth, prefix) in enumerate(self.buckets)
            ),
            "bucket int, first bigint, last bigint",
        )
        slots = slot_ranges.select(
            "bucket", F.explode(F.sequence("first", "last")).alias("slot")
        )
        with_slot = df.withColumn("slot", self._prefix(depth))
        return with_slot.join(F.broadcast(slots), "slot", "left").drop("slot")

    def grown(self, key_sizes: DataFrame, capacity: int, total: int) -> BucketDirectory:
        """Return a directory with buckets split to fit ``capacity`` bytes, up to the maximum depth.

        ``key_sizes`` holds ``bytes`` per ``key``, and ``total`` is the overall size in bytes. One
        aggregation by prefix covers several directory doublings.
        """
        max_depth = min(self.key_bits, _MAX_DEPTH)
        depth = min(max_depth, math.ceil(total / capacity).bit_length() + 2)
        while True:
            sizes = dict(key_sizes.groupBy(self._prefix(depth)).sum("bytes").collect())
            if depth == max_depth or max(sizes.values(), default=0) <= capacity:
                return BucketDirectory(
                    self.key_bits,
                    tuple(_split_bucket(Bucket(0, 0), sizes, depth, capacity)),
                )
            depth = min(max_depth, depth + 3)

    def _prefix(self, depth: int) -> Column:
        return F.shiftright("key", self.key_bits - depth)


def _split_bucket(
    bucket: Bucket, sizes: dict[int, int], depth: int, capacity: int
) -> Iterator[Bucket]:
    """Recursively split an oversized bucket. ``sizes`` maps its ``depth``-bit prefixes to bytes."""
    if bucket.depth == depth or sum(sizes.values()) <= capacity:
        yield bucket
        return
    for prefix in (2 * bucket.prefix, 2 * bucket.prefix + 1):
        child = Bucket(bucket.depth + 1, prefix)
        child_sizes = {
            p: size for p, size in sizes.items() if p >> (depth - child.depth) == prefix
        }
        yield from _split_bucket(child, child_sizes, depth, capacity)


@dataclass(frozen=True)
class HashIndex:
    """An index stored as ``directory.json`` plus one Parquet file per bucket under ``buckets``.

    There is one entry per distinct text: ``bucket``, ``key``, ``chain_no`` (its position in the
    key's collision chain), ``text_sha256``, ``keep_id`` and ``group_size``.
    """

    spark: SparkSession
    path: str
    directory: BucketDirectory

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> HashIndex:
        metadata = json.loads(
            FileSystemPath(spark, f"{path}/directory.json").read_text()
        )
        buckets = tuple(Bucket(*bucket) for bucket in metadata["buckets"])
        return cls(spark, path, BucketDirectory(metadata["key_bits"], buckets))

    def entries(self) -> DataFrame:
        return self.spark.read.parquet(escape_glob(f"{self.path}/buckets"))

    def probe(self, docs: DataFrame) -> DataFrame:
        """Look up ``docs`` in the index. Unmatched rows get null ``keep_id`` and ``group_size``."""
        joined = self.find(stage(_compute_text_metadata(docs, self.directory.key_bits)))
        return joined.select("doc_id", "keep_id", "group_size", "text_sha256")

    def find(self, text_metadata: DataFrame) -> DataFrame:
        """Join rows to index entries by key, using the SHA-256 digest to resolve collisions."""
        return skew_safe_join(text_metadata, self.entries(), ["key", "text_sha256"])


def find_exact_duplicates(
    docs: DataFrame,
    index_path: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Group documents whose texts are identical after ``normalized_text``.

    Returns ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size`` (its row count),
    ``kept`` (whether the two ids match) and ``text_sha256``. Null and empty texts are treated as
    equal. Rows that tie for the smallest id are all ``kept``. If given, ``index_path`` must be a
    new directory, and the index is persisted there. Lowering ``key_bits`` lengthens collision
    chains but does not affect the result.
    """
    marked = _mark_duplicates(docs, index_path, bucket_bytes, key_bits)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """Deduplicate ``docs`` to exactly one ``kept`` row per ``find_exact_duplicates`` group."""
    marked = _mark_duplicates(docs, index_path, BUCKET_BYTES, KEY_BITS)
    return keep_one_per_group(
        docs, marked.withColumn("group", F.struct("key", "chain_no"))
    )


def _mark_duplicates(
    docs: DataFrame, path: str | None, bucket_bytes: int, key_bits: int
) -> DataFrame:
    if not 1 <= key_bits <= KEY_BITS:
        raise ValueError(f"key_bits must be from 1 to {KEY_BITS}")
    spark = docs.sparkSession
    path = path or scratch_path(spark, "hash-index")
    text_metadata, metrics = stage_with_metrics(
        _compute_text_metadata(docs, key_bits), total=F.sum("bytes")
    )
    total = metrics["total"] or 0
    target_bytes = min(bucket_bytes, 2 * total // get_shuffle_partitions(docs))
    capacity = max(target_bytes, total // _MAX_FULL_BUCKETS, _ENTRY_BYTES)

    # Splitting cannot separate copies of one text, so hot keys over capacity get overflow pages.
    key_sizes = stage(text_metadata.groupBy("key").agg(F.sum("bytes").alias("bytes")))
    is_hot_key = F.col("bytes") > capacity
    directory = BucketDirectory(key_bits).grown(
        key_sizes.filter(~is_hot_key), capacity, total
    )
    page_counts = {
        key: math.ceil(size / capacity)
        for key, size in key_sizes.filter(is_hot_key).collect()
    }

    _build_collision_chains(
        _merge_equal_texts(docs, directory, page_counts), directory
    ).write.parquet(f"{path}/buckets")
    FileSystemPath(spark, f"{path}/directory.json").create_text(
        json.dumps(vars(directory))
    )
    joined = HashIndex(spark, path, directory).find(text_metadata)
    return joined.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def _hash_texts(docs: DataFrame, key_bits: int) -> DataFrame:
    texts = docs.select(
        "doc_id", row_key().alias("row_key"), normalized_text().alias("text")
    )
    return texts.withColumn(
        "key", F.shiftrightunsigned(F.xxhash64("text"), 64 - key_bits)
    )


def _compute_text_metadata(docs: DataFrame, key_bits: int) -> DataFrame:
    size = F.octet_length("text").cast("bigint") + _ENTRY_BYTES
    metadata_cols = {"text_sha256": F.sha2("text", 256), "bytes": size}
    return _hash_texts(docs, key_bits).withColumns(metadata_cols).drop("text")


def _merge_equal_texts(
    docs: DataFrame, directory: BucketDirectory, page_counts: dict[int, int]
) -> DataFrame:
    """Repartition by ``owner`` and merge identical texts. This is the only full shuffle of texts.

    Each overflow page gets its own partition, and its distinct texts are retained for comparison
    with the key's other pages. The salt that picks a row's page includes the input partition id,
    so duplicates are spread out even when their ids are all null or all the same.
    """
    n_partitions = len(directory.buckets)
    page_ranges = []
    for key, count in page_counts.items():
        page_ranges.append((key, n_partitions, count))
        n_partitions += count
    overflow = create_local_dataframe(
        docs.sparkSession, page_ranges, "key bigint, first_page int, pages int"
    )
    page = F.col("first_page") + F.pmod(
        F.hash("doc_id", F.spark_partition_id()), F.col("pages")
    )
    return (
        directory.route(_hash_texts(docs, directory.key_bits))
        .join(F.broadcast(overflow), "key", "left")
        .select(
            "doc_id", "text", "key", "bucket", F.coalesce(page, "bucket").alias("owner")
        )
        .repartitionById(n_partitions, "owner")
        .groupBy("owner", "bucket", "key", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .withColumn("text_sha256", F.sha2("text", 256))
        .withColumn("text", F.when(F.col("owner") != F.col("bucket"), F.col("text")))
    )


def _build_collision_chains(merged: DataFrame, directory: BucketDirectory) -> DataFrame:
    chain_window = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    return (
        merged.repartitionById(len(directory.buckets), "bucket")
        .groupBy("bucket", "key", "text_sha256", "text")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .drop("text")
        .withColumn("chain_no", F.row_number().over(chain_window) - 1)
    )
