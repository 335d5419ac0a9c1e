from __future__ import annotations

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from milepost.llm import queries, warc_format
from milepost.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from milepost.operators.frames import create_local_dataframe
from tests.builders import collect_sorted_tuples, write_files
from tests.llm.corpus import sorted_tuples, random_prose, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"3;x=y\r\nabc\r\nA\r\n0\r\n4567890\r\n0\r\n\r\n"
)


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(name: str, block: bytes, **fields) -> bytes:
    headers = {"Type": "response", "Record_ID": name} | fields
    lines = [
        f"WARC-{field.replace('_', '-')}: {value}" for field, value in headers.items()
    ]
    lines += ["Content-Type: application/http;", " msgtype=response"]
    lines += [f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_segmented_records(
    name: str, total: int = len(CHUNKED_RESPONSE)
) -> list[bytes]:
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": name}
    return [
        record(name, CHUNKED_RESPONSE[:20], Segment_Number=1),
        record(
            f"{name}2", CHUNKED_RESPONSE[20:55], Segment_Number=2, **continuation_fields
        ),
        record(
            f"{name}3",
            CHUNKED_RESPONSE[55:],
            Segment_Number=3,
            Segment_Total_Length=total,
            **continuation_fields,
        ),
    ]


def test_round_trip_query_returns_every_page(spark, medium_tables):
    pages = pq.read_table(f"{medium_tables}/pages.parquet").to_pylist()
    result_df = queries.archive_round_trip(spark, medium_tables)
    assert collect_sorted_tuples(
        result_df, "page_id", "payload_bytes", "payload_digest", "problem"
    ) == sorted(
        (page["page_id"], len(html := page["html"].encode()), sha1(html), None)
        for page in pages
    )
    assert result_df.filter("n_segments > 1").count() > 0


def test_round_trip_preserves_edge_case_payloads(spark, tmp_path):
    long_page = random_prose(random.Random(0), 100_000)
    warc_like_page = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n\x00"
    pages = [
        (1, None, None),
        (2, "http://example.com/a b\r\nWARC-Type: x", ""),
        (3, "u", long_page),
        (4, "u", long_page),
        (None, "u", long_page),
        *[(5, "u", "🚗" * 500)] * 2,
        (6, "u", warc_like_page),
    ]
    layout = ArchiveLayout(segment_bytes=333, chunk_bytes=7)
    path = str(tmp_path / "archives")
    write_archives(
        with_conflicting_columns(create_local_dataframe(spark, pages, PAGES_SCHEMA)),
        path,
        layout,
    )

    records_df = resolve_revisits(read_archives(spark, path))

    assert collect_sorted_tuples(
        records_df, "page_id", "payload", "problem"
    ) == sorted_tuples(
        (page_id, (html or "").encode(), None) for page_id, _, html in pages
    )
    revisits_df = records_df.filter("record_type = 'revisit'")
    assert collect_sorted_tuples(revisits_df, "page_id", "refers_to") == [
        (1, 2),
        (3, 4),
        (None, 4),
    ]
    assert collect_sorted_tuples(records_df, "page_id", "url")[:2] == [
        (1, None),
        (2, "http://example.com/a%20b%0D%0AWARC-Type:%20x"),
    ]
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(path).glob("part-*")
    )
    assert (
        archive_bytes.startswith(b"WARC/1.1\r\n")
        and b"WARC-Type: continuation\r\n" in archive_bytes
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_local_dataframe(
        spark, [(i, "u", "x" * (i // 2)) for i in range(6)], PAGES_SCHEMA
    )
    write_archives(pages_df, str(tmp_path / "a"), ArchiveLayout(min_revisit_bytes=2))
    revisits_df = read_archives(spark, str(tmp_path / "a")).filter(
        "record_type = 'revisit'"
    )
    assert collect_sorted_tuples(revisits_df, "page_id") == [(4,)]


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    # Synthetic archives, intentionally corrupted.
    first, second, third = make_segmented_records("whole")
    conflicting_segment = record(
        "x", b"other", Type="continuation", Segment_Origin_ID="forked", Segment_Number=2
    )
    files = {
        "a.warc": third + second,
        "sub/b.warc.gz": gzip.compress(second + first),
        "gaps.warc": b"".join(
            make_segmented_records("gap")[::2] + make_segmented_records("headless")[1:]
        ),
        "cut.warc": make_segmented_records("cut")[0],
        "wrong.warc": b"".join(
            [
                *make_segmented_records("long", total=999),
                *make_segmented_records("forked"),
                conflicting_segment,
            ]
        ),
        "http.warc": record("chunks", CHUNKED_RESPONSE[:-9])
        + record("head", b"HTTP/1.1 200"),
        "digest.warc": record(
            "digest", CHUNKED_RESPONSE, Payload_Digest=f"sha1:{sha1(b'else')}"
        ),
        "revisit.warc": record("revisit", b"", Type="revisit", Refers_To="absent"),
        "short.warc": record("intact", CHUNKED_RESPONSE)
        + record("lost", CHUNKED_RESPONSE)[:-20],
        "noise.warc": b"no archive",
    }
    records_df = resolve_revisits(read_archives(spark, write_files(tmp_path, files)))
    assert collect_sorted_tuples(records_df, "record_id", "problem", "payload") == [
        ("chunks", "bad_chunking", None),
        ("cut", "missing_segment", None),
        ("digest", "digest_mismatch", None),
        ("forked", "conflicting_segments", None),
        ("gap", "missing_segment", None),
        ("head", "malformed_http", None),
        ("headless", "missing_segment", None),
        ("intact", None, b"abc0\r\n4567890"),
        ("long", "length_mismatch", None),
        ("revisit", "unresolved_revisit", None),
        ("whole", None, b"abc0\r\n4567890"),
        (None, "malformed_archive", None),
        (None, "truncated_archive", None),
    ]


def test_truncated_gzip_yields_intact_records_before_raising():
    members = [
        warc_format.format_record({"WARC-Record-ID": i}, CHUNKED_RESPONSE)
        for i in (1, 2)
    ]
    records = warc_format.parse_records(b"".join(members)[:-40])
    assert next(records)[1] == CHUNKED_RESPONSE
    with pytest.raises(warc_format.WarcFormatError, match="truncated_archive"):
        next(records)


def test_round_trip_handles_empty_table(spark, tmp_path):
    write_archives(create_local_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path / "a"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "a"))).isEmpty()
