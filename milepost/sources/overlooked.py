"""Read files that Spark's built-in sources skip or can't open.

Spark treats names starting with ``_`` or ``.`` as metadata files and never lists empty files, and
Hadoop fails on names containing ``:``. In a landing folder, all of these are data files. They are
discovered by walking the folder and read in blocks on the executors with PyArrow.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.runtime.filesystem import FileSystemPath, escape_glob

FILE_SCHEMA = "file_uri string, uri_name string, size bigint"
BLOCK_BYTES = 128 << 20

_READ_BUFFER_BYTES = 4 << 20
_UNLISTED_PATH_PATTERN = r"(?:^|/)[_.]|:|\._COPYING_/"


class UnlistedFile(NamedTuple):
    file_uri: str
    uri_name: str
    size: int


def is_unlisted_path(relative_path: Column) -> Column:
    """Check whether a path is one that Spark normally skips or can't open.

    Spark does list a few such files. Filter them out of its scan to avoid reading them twice.
    """
    return relative_path.rlike(_UNLISTED_PATH_PATTERN)


def find_unlisted_files(
    spark: SparkSession, folder: str, ending: str = ""
) -> Iterator[UnlistedFile]:
    root = FileSystemPath(spark, folder)
    base_uri = root.uri().rstrip("/")
    for path, size in root.walk():
        if path.endswith(ending) and (
            not size or re.search(_UNLISTED_PATH_PATTERN, path)
        ):
            yield UnlistedFile(
                f"{base_uri}/{quote(path)}", quote(path.rpartition("/")[2]), size
            )


def read_lines(files: DataFrame) -> DataFrame:
    """Read ``files`` (``FILE_SCHEMA`` rows) into the same format as ``csv_files.read_text_lines``.

    A line belongs to the block in which it starts. An unreadable file fails the job with an error
    that names the file.
    """

    def iter_chunks(uri: str, start: int, size: int) -> Iterator[bytes]:
        """Yield the block in line-aligned chunks of a few MB. Empty files yield one empty line."""
        if not size:
            yield b""
            return
        filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        with filesystem.open_input_file(path) as file:

            def find_line_start(offset: int) -> int:
                while offset and (buffer := file.read_at(1 << 16, offset - 1)):
                    if (newline_index := buffer.find(b"\n")) >= 0:
                        return offset + newline_index
                    offset += len(buffer)
                return min(offset, size)

            offset, end = find_line_start(start), find_line_start(
                min(start + BLOCK_BYTES, size)
            )
            while offset < end:
                chunk_end = find_line_start(min(offset + _READ_BUFFER_BYTES, end))
                chunk = file.read_at(chunk_end - offset, offset)
                yield (
                    chunk
                    if offset
                    else chunk.removeprefix("\N{BYTE ORDER MARK}".encode())
                )
                offset = chunk_end

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            for chunk in iter_chunks(
                block["file_uri"], block["block"], block.pop("size")
            ):
                lines = pc.split_pattern(
                    pa.array([chunk.removesuffix(b"\n")]), "\n"
                ).flatten()
                metadata = {
                    name: pa.repeat(value, len(lines)) for name, value in block.items()
                }
                yield pa.record_batch(metadata | {"value": lines})

    offsets = F.expr(f"sequence(0, greatest(size - 1, 0), {BLOCK_BYTES})")
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = files.withColumn("block", F.explode(offsets)).repartition(
        num_partitions, "file_uri", "block"
    )
    lines = blocks.mapInArrow(
        read_blocks, "file_uri string, uri_name string, block bigint, value binary"
    )
    return lines.withColumn("value", F.col("value").cast("string"))


def post_notices(spark: SparkSession, folder: str, ending: str, notices: str) -> None:
    """Write one notification per unlisted file to the ``notices`` folder for a stream to read."""
    FileSystemPath(spark, notices).create_folder()
    for file in find_unlisted_files(spark, folder, ending):
        uri_hash = hashlib.sha256(file.file_uri.encode()).hexdigest()
        notification = FileSystemPath(spark, f"{notices}/{uri_hash}.json")
        if not notification.exists():
            notification.create_text(json.dumps(file._asdict()))


def read_file_notifications(
    spark: SparkSession, notices: str, **options: str | int
) -> DataFrame:
    """Stream one ``FILE_SCHEMA`` row for each file registered by ``post_notices``."""
    reader = spark.readStream.options(**options)
    return reader.json(escape_glob(notices), FILE_SCHEMA, pathGlobFilter="*.json")
