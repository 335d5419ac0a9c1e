"""Deterministic shuffling into shards using a Feistel permutation of global row numbers."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.documents import columns_except
from milepost.llm.words import splitmix64_mix
from milepost.llm.workers import make_arrow_udf
from milepost.operators.ordering import number_rows
from milepost.runtime.filesystem import escape_glob
from milepost.runtime.scratch import scratch_scope, short_lived_shuffles

_FEISTEL_ROUNDS = 8
_SHARD_COLUMNS = ("row_no", "shard", "slot")

# Compressed text is about a third smaller than with Snappy, Spark's default codec.
_TEXT_CODEC = "zstd"


@dataclass(frozen=True)
class ShardLayout:
    """An invertible mapping from row numbers to shards and slots that needs no lookup table.

    A Feistel network permutes the numbers below the next power of four. A result of ``n_rows`` or
    more is permuted again until it is in range (cycle walking; Black and Rogaway, 2002), which
    takes fewer than four passes on average. The shuffled positions are then assigned round-robin,
    so shard sizes differ by at most one row.
    """

    n_rows: int
    n_shards: int
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_shards < 1:
            raise ValueError("There must be at least one shard")

    def locate(self, row_numbers: ArrayLike) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot for each row number."""
        slots, shards = np.divmod(self._walk(row_numbers, self._forward), self.n_shards)
        return shards, slots

    def rows_at(self, shards: ArrayLike, slots: ArrayLike) -> np.ndarray:
        """Return the row numbers at the given shards and slots."""
        return self._walk(np.asarray(slots) * self.n_shards + shards, self._backward)

    @property
    def _half_bits(self) -> int:
        return ((self.n_rows - 1).bit_length() + 1) // 2

    @property
    def _round_keys(self) -> list[np.uint64]:
        rng = random.Random(self.seed)
        return [np.uint64(rng.getrandbits(64)) for _ in range(_FEISTEL_ROUNDS)]

    def _forward(self, values: np.ndarray) -> np.ndarray:
        bits = self._half_bits
        mask = (1 << self._half_bits) - 1
        left, right = values >> bits, values & mask
        for key in self._round_keys:
            left, right = right, left ^ (splitmix64_mix(right + key) & mask)
        return left << bits | right

    def _backward(self, values: np.ndarray) -> np.ndarray:
        bits = self._half_bits
        mask = (1 << self._half_bits) - 1
        left, right = values >> bits, values & mask
        for key in reversed(self._round_keys):
            left, right = right ^ (splitmix64_mix(left + key) & mask), left
        return left << bits | right

    def _walk(
        self, indices: ArrayLike, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.atleast_1d(indices).astype(np.uint64)
        if (values >= self.n_rows).any():
            raise ValueError(f"The layout has only {self.n_rows} rows")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.n_rows]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``row_no``, ``shard`` and ``slot`` columns, all zero-based and contiguous.

    Rows are numbered by ``order_by``, nulls last, with ties broken by a content hash, so the result
    doesn't depend on how the input is partitioned. Duplicate rows each get their own slot.
    """
    packed = df.select(F.struct(*columns_except(df, _SHARD_COLUMNS)).alias("row"))
    sort_keys = [F.col("row")[name].asc_nulls_last() for name in order_by]
    content_hash = F.xxhash64(F.to_json("row"))
    numbered = number_rows(
        packed, [*sort_keys, content_hash], "row_no", start=0, compression=_TEXT_CODEC
    )
    layout = ShardLayout(numbered.count(), n_shards, seed)

    def locate(row_numbers: pa.Array) -> pa.Array:
        shards, slots = layout.locate(row_numbers.to_numpy())
        return pa.StructArray.from_arrays(
            [shards.astype(np.int32), slots], ["shard", "slot"]
        )

    location = make_arrow_udf(df.sparkSession, locate, "shard int, slot bigint")(
        "row_no"
    )
    return numbered.withColumn("place", location).select("row.*", "row_no", "place.*")


def write_shards(
    df: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    compression: str = _TEXT_CODEC,
) -> DataFrame:
    """Write ``df`` to a new directory as ``shard=<n>`` partitions and return the rows read back.
    A large shard is written by multiple tasks; reading its files in name order gives slot order.

    Rows are shuffled for numbering, staged, and shuffled again into shards. The first shuffle is
    freed before the second is written, and only the shards remain after the call.
    """
    spark = df.sparkSession
    with scratch_scope(spark), short_lived_shuffles(spark):
        sharded = assign_shards(df, n_shards, seed).repartitionByRange("shard", "slot")
        writer = sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        )
        writer.parquet(path, compression=compression)
    return spark.read.schema(sharded.schema).parquet(escape_glob(path))
