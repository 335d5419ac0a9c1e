"""Write pages as WARC records, and read and reassemble records from web archives.

A long record is stored as a first segment and ``continuation`` records, which may be in other
files. The reader groups segments by origin id, sorts them by segment number, validates their total
length and then decodes the HTTP chunked transfer encoding. Only segmented records are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.llm import warc_format
from milepost.llm.documents import text_or_empty
from milepost.llm.warc_format import WarcFormatError
from milepost.llm.workers import BATCH_BYTES, make_arrow_udf, prepare_workers
from milepost.operators.joins import skew_safe_join
from milepost.runtime.filesystem import escape_glob
from milepost.runtime.scratch import stage

NO_URL = "urn:x-no-url"

_HTTP_RESPONSE = "application/http; msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "page_id": "x-page-id",
    "origin": "warc-segment-origin-id",
    "segment_no": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_NUMERIC_COLUMNS = ("page_id", "segment_no", "total_length")
_SEGMENT_COLUMNS = ("origin", "segment_no", "total_length")
_METADATA_COLUMNS = [
    "file",
    *(name for name in _COLUMN_TO_HEADER if name not in _SEGMENT_COLUMNS),
]


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings in bytes: archive file, record block, HTTP chunk, and the minimum payload size
    for storing a duplicate as a revisit record.
    """

    archive_bytes: int = 32 << 20
    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    min_revisit_bytes: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.segment_bytes <= 8 << 20 or self.chunk_bytes < 1:
            raise ValueError(
                "Segments must have 1 byte to 8 MiB, and chunks at least 1 byte"
            )


def write_archives(
    pages: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    date: datetime | None = None,
) -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a record in a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Among duplicate payloads, the row with
    the highest ``page_id`` and then ``url`` (nulls sort lowest) becomes the ``response``, and the
    others become ``revisit`` records that refer to it. Duplicate rows produce duplicate records.
    Other columns are ignored.

    Each record is gzipped separately. Files go through Spark's commit protocol, so a lost executor
    leaves no partial file, but they keep Spark's file names (``part-*.txt``).
    """
    prepare_workers(pages.sparkSession)
    payloads = pages.select(
        F.struct("page_id", "url").alias("page"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = stage(
        payloads.where(F.length("payload") >= layout.min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def format_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        gzip_members = (
            member for row in rows for member in _format_page(row, layout, timestamp)
        )
        for member_batch in _batch_by_size(
            (member, len(member)) for member in gzip_members
        ):
            yield pa.record_batch(
                {"records": [_strip_trailing_zero_byte(b"".join(member_batch))]}
            )

    formatted = skew_safe_join(payloads, originals, ["content"]).mapInArrow(
        format_pages, "records binary"
    )
    writer = formatted.select(F.col("records").cast("string")).write
    writer.option(
        "maxRecordsPerFile", max(1, layout.archive_bytes // BATCH_BYTES)
    ).text(path, compression="none", lineSep="\0")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` into one row per record, reassembling segmented records.

    Columns: ``file``, ``record_id``, ``record_type``, ``url``, ``date``, ``content_type``,
    ``refers_to_record``, ``page_id``, ``n_segments``, ``payload``, ``payload_digest`` (base32
    SHA-1) and ``problem``. A revisit has no payload; see ``resolve_revisits``.

    Corrupt records are reported, never skipped. They have no payload, and their ``problem`` is
    ``missing_segment``, ``conflicting_segments``, ``length_mismatch``, ``malformed_http``,
    ``bad_chunking`` or ``digest_mismatch``. A truncated or malformed file yields the valid records
    before the error, plus one row with ``truncated_archive`` or ``malformed_archive``.

    A task holds one compressed file in memory at a time, so files must be under 2 GB.
    """
    prepare_workers(spark)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(escape_glob(path)).select("path", "content")
    unsegmented = _parse(files, segments=False).select(
        *_METADATA_COLUMNS, F.lit(1).alias("n_segments"), "block", "problem"
    )
    records = unsegmented.unionByName(
        _reassemble_segments(_parse(files, segments=True))
    )

    return_type = "payload binary, payload_digest string, problem string"
    decoded = make_arrow_udf(spark, _decode_blocks, return_type)(
        F.when(~F.col("record_type").eqNullSafe("revisit"), F.col("block")),
        F.lower("content_type").startswith("application/http"),
        F.regexp_extract(F.upper("declared_digest"), "^SHA1:([A-Z2-7]{32})$", 1),
        F.col("problem"),
    )
    metadata_columns = [name for name in _METADATA_COLUMNS if name != "declared_digest"]
    return records.select(*metadata_columns, "n_segments", F.inline(F.array(decoded)))


def resolve_revisits(
    records: DataFrame, inherited_columns: Sequence[str] = ("payload", "payload_digest")
) -> DataFrame:
    """Copy ``inherited_columns`` to each revisit from the record it refers to, and add that
    record's page id as ``refers_to``. If no record matches, ``problem`` is set to
    ``unresolved_revisit``. ``records`` is staged, so drop unneeded columns first.
    """
    records = stage(records)
    is_revisit = F.col("record_type") == "revisit"
    originals = (
        records.where(
            ~is_revisit & F.col("problem").isNull() & F.col("record_id").isNotNull()
        )
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.max(F.struct("page_id", *inherited_columns)).alias("original"))
    )
    revisits = skew_safe_join(
        records.where(is_revisit), originals, ["refers_to_record"]
    ).withColumns(
        {name: F.col("original")[name] for name in inherited_columns}
        | {
            "refers_to": F.col("original.page_id"),
            "problem": F.when(F.col("original").isNull(), "unresolved_revisit"),
        }
    )
    non_revisits = records.where(~is_revisit.eqNullSafe(True))
    return non_revisits.unionByName(revisits.drop("original"), allowMissingColumns=True)


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_page(
    row: dict[str, Any], layout: ArchiveLayout, date: str
) -> Iterator[bytes]:
    page = row["page"]
    original = row["original"] or row["page"]
    record_id = _make_record_id(page, row["content"])
    common_headers = {
        "WARC-Target-URI": warc_format.escape_uri(page["url"] or NO_URL),
        "WARC-Date": date,
    }
    headers = common_headers | {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Payload-Digest": f"sha1:{warc_format.sha1_base32(row['payload'])}",
        "X-Page-ID": page["page_id"],
        "Content-Type": _HTTP_RESPONSE,
    }
    block = warc_format.CHUNKED_HTML_HEAD
    if original == page:
        block += warc_format.chunked(row["payload"], layout.chunk_bytes)
    else:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original, row["content"]),
            "WARC-Refers-To-Target-URI": warc_format.escape_uri(
                original["url"] or NO_URL
            ),
            "WARC-Refers-To-Date": date,
        }
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_no, offset in enumerate(offsets, 1):
        if segment_no > 1:
            headers = common_headers | {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _make_record_id(record_id, segment_no),
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_no == len(offsets) else None
                ),
            }
        headers["WARC-Segment-Number"] = segment_no if len(offsets) > 1 else None
        yield warc_format.format_record(
            headers, block[offset : offset + layout.segment_bytes]
        )


def _strip_trailing_zero_byte(gzip_members: bytes) -> bytes:
    """Strip the zero byte ending a gzip member under 16 MiB; the writer's ``lineSep`` restores it."""
    if gzip_members[-1]:
        raise ValueError("A record's headers are several megabytes long")
    return gzip_members[:-1]


def _batch_by_size[Item](
    sized_items: Iterable[tuple[Item, int]],
) -> Iterator[list[Item]]:
    batch, batch_bytes = [], 0
    for item, size in sized_items:
        batch.append(item)
        batch_bytes += size
        if batch_bytes >= BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _parse(files: DataFrame, segments: bool) -> DataFrame:
    """Parse record segments if ``segments`` is true, otherwise unsegmented records and errors."""
    string_fields = ", ".join(
        f"{name} string" for name in ["file", *_COLUMN_TO_HEADER, "problem"]
    )
    schema = StructType.fromDDL(f"{string_fields}, block binary")
    arrow_schema = to_arrow_schema(schema)

    def iter_rows_with_size(
        path: str, content: bytes
    ) -> Iterator[tuple[dict[str, Any], int]]:
        try:
            for headers, block in warc_format.parse_records(content):
                row = {
                    name: headers.get(header)
                    for name, header in _COLUMN_TO_HEADER.items()
                }
                if segments == bool(
                    row["segment_no"] and (row["origin"] or row["record_id"])
                ):
                    size = len(block) + sum(map(len, headers.values()))
                    yield row | {"file": path, "block": block}, size
        except WarcFormatError as error:
            if not segments:
                yield {"file": path, "problem": str(error)}, 0

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for rows in _batch_by_size(
                    iter_rows_with_size(path.as_py(), content.as_py())
                ):
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    numeric_columns = {
        name: F.col(name).try_cast("bigint") for name in _NUMERIC_COLUMNS
    }
    return files.mapInArrow(parse_batches, schema).withColumns(
        numeric_columns | {"url": F.nullif(F.btrim("url", F.lit("<>")), F.lit(NO_URL))}
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble segments into records. Segments are deduplicated first, so a group is never larger
    than its record. A record is returned once per occurrence of its first segment.
    """
    is_first = F.col("segment_no") == 1
    deduplicated = segments.groupBy(
        F.coalesce("origin", "record_id").alias("origin"), "segment_no", "block"
    ).agg(
        F.min(F.struct(*_METADATA_COLUMNS)).alias("head"),
        F.max("total_length").alias("total_length"),
        F.count("*").alias("copies"),
    )
    grouped = deduplicated.groupBy("origin").agg(
        F.min_by("head", "segment_no").alias("head"),
        F.sort_array(F.collect_list(F.struct("segment_no", "block"))).alias("parts"),
        F.max("total_length").alias("total_length"),
        F.coalesce(F.max(F.when(is_first, F.col("copies"))), F.lit(1)).alias("copies"),
    )
    segment_numbers = F.col("parts.segment_no")
    block = _concat_blocks(F.col("parts.block"))
    has_gap = (
        segment_numbers != F.sequence(F.lit(1).cast("bigint"), F.size(segment_numbers))
    ).eqNullSafe(True)
    problem = (
        F.when(
            F.size(F.array_distinct(segment_numbers)) < F.size(segment_numbers),
            "conflicting_segments",
        )
        .when(has_gap | F.col("total_length").isNull(), "missing_segment")
        .when(F.length(block) != F.col("total_length"), "length_mismatch")
    )
    reassembled = grouped.select(
        F.col("head").withField("record_id", F.col("origin")).alias("head"),
        F.size(segment_numbers).alias("n_segments"),
        F.when(problem.isNull(), block).alias("block"),
        problem.alias("problem"),
        F.explode(F.sequence(F.lit(1), "copies")),
    )
    return reassembled.select("head.*", "n_segments", "block", "problem")


def _concat_blocks(blocks: Column) -> Column:
    """Concatenate binary blocks in one pass. The casts reinterpret the bytes without decoding."""
    return F.array_join(blocks.cast("array<string>"), "").cast("binary")


def _decode_blocks(*columns: pa.Array) -> pa.Array:
    decoded = list(map(_decode_block, *(column.to_pylist() for column in columns)))
    fields = {
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
    return pa.array(decoded, pa.struct(fields))


def _decode_block(
    block: bytes | None, is_http: bool, declared_digest: str | None, problem: str | None
) -> tuple[bytes | None, str | None, str | None]:
    if block is None:
        return None, None, problem
    try:
        payload = warc_format.extract_http_payload(block) if is_http else block
    except WarcFormatError as error:
        return None, None, str(error)
    digest = warc_format.sha1_base32(payload)
    if declared_digest and declared_digest != digest:
        return None, None, "digest_mismatch"
    return payload, digest, None
