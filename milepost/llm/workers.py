"""Run the package's Python functions on executors with bounded memory usage."""

from __future__ import annotations

import functools
import io
import zipfile
from collections.abc import Callable, Hashable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from milepost.llm.documents import columns_except, text_or_empty
from milepost.runtime.filesystem import FileSystemPath
from milepost.runtime.scratch import application_scratch_path

BATCH_BYTES = 2 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to the executors and set an Arrow batch size suited to long texts,
    unless the session already configures one.
    """
    _distribute_package(spark.sparkContext.applicationId)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a Spark UDF."""
    prepare_workers(spark)

    def wrapper(*arrays: pa.Array) -> pa.Array:
        # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak memory.
        result = function(*arrays)
        pa.default_memory_pool().release_unused()
        return result

    return F.arrow_udf(wrapper, return_type)


def add_text_metrics(
    docs: DataFrame,
    compute_metrics: Callable[[pa.Array], dict[str, Any]],
    schema_ddl: str,
    text: Column | None = None,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` to ``docs`` by applying ``compute_metrics`` to the texts.

    Only the text is sent to Python. ``compute_metrics`` receives batches of about ``BATCH_BYTES``
    of untruncated, non-null texts, with any invalid UTF-8 replaced.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.record_batch(compute_metrics(batch)).to_struct_array()
            for batch in _iter_text_batches(texts)
        ]
        return pa.concat_arrays([chunk.cast(arrow_type) for chunk in chunks])

    metrics_udf = make_arrow_udf(docs.sparkSession, compute_batch_metrics, schema)
    metrics = metrics_udf(F.make_valid_utf8(text_or_empty() if text is None else text))
    # The inline generator makes the UDF run once, even if its output is both filtered and selected.
    return docs.select(*columns_except(docs, schema.names), F.inline(F.array(metrics)))


class Memo(dict):
    """Bounded cache of ``compute`` results for short keys. All entries are evicted when full."""

    def __init__(
        self, compute: Callable, entries: int = 340_000, max_key_length: int = 64
    ) -> None:
        super().__init__()
        self._compute = compute
        self._entries = entries
        self._longest_key = max_key_length

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if len(key) <= self._longest_key:
            if len(self) >= self._entries:
                self.clear()
            self[key] = value
        return value


def _iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // (
        2 * BATCH_BYTES
    )
    offsets = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1)]
    for start, end in zip(offsets, [*offsets[1:], len(texts)]):
        yield texts[start:end]


@functools.cache
def _distribute_package(application_id: str) -> None:
    spark = SparkSession.active()
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_files(resources.files(package), package):
            archive.writestr(name, source)
    path = f"{application_scratch_path(spark, package)}.zip"
    FileSystemPath(spark, path).create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _iter_module_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
