from __future__ import annotations

import csv
import io
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from milepost.functions.text import MISSING_TOKENS, NULL_TOKENS
from milepost.operators.frames import create_local_dataframe
from milepost.quality.structure import audit_structure
from milepost.sources import csv_files, overlooked
from milepost.sources.csv_files import CsvFormat, read_csv, read_text_lines
from milepost.sources.extracts import read_extract_fields
from milepost.sources.landing import LandingFolder
from milepost.sources.queries import profile_csv_scan
from tests.builders import collect_sorted_tuples, write_files

COLUMN_NAMES = ["a", "b", "c", "obs. do órgão", "two\nlines"]

# Synthetic field contents chosen to exercise parser edge cases.
FIELD_FRAGMENTS = [
    "x",
    "ação",
    ";",
    '"',
    '""',
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "NA",
    '";"',
    "y" * 150,
]


def random_csv(rng: random.Random, separator: str = ";") -> str:
    header = rng.sample(COLUMN_NAMES, rng.randint(2, len(COLUMN_NAMES)))
    line_ending = rng.choice(["\n", "\r\n"])

    def format_field(value: str) -> str:
        needs_quotes = set(value) & {separator, '"', "\n", "\r"} or rng.random() < 0.2
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    records = [[]] * rng.randrange(2) + [header]
    for _ in range(rng.choice([0, 60, 60, 60])):
        num_fields = max(0, len(header) + rng.choice([0, 0, 0, 0, -1, 1, -9]))
        records.append(
            [
                "".join(rng.choices(FIELD_FRAGMENTS, k=rng.randrange(4)))
                for _ in range(num_fields)
            ]
        )
    return "".join(
        separator.join(map(format_field, record)) + line_ending for record in records
    )


def parse_with_stdlib(
    content: str, separator: str = ";", null_tokens=NULL_TOKENS
) -> list[dict]:
    """Parse with Python's csv module, dropping blank lines and records with extra fields."""
    reader = csv.reader(
        io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline=""),
        delimiter=separator,
    )
    header, *records = filter(None, reader)
    return [
        dict.fromkeys(header)
        | {name: v for name, v in zip(header, record) if v not in null_tokens}
        for record in records
        if len(record) <= len(header)
    ]


def extract_cells(name: str, separator: str, encoding: str, content: bytes, limit=None):
    records = parse_with_stdlib(content.decode(encoding), separator, MISSING_TOKENS)[
        :limit
    ]
    return [
        (name, i, *cell)
        for i, record in enumerate(records, 1)
        for cell in record.items()
    ]


@pytest.mark.parametrize(
    "block_bytes, compiled, as_batch",
    [
        ("128m", "true", 0),
        ("1500", "true", 0),
        ("1500", "false", 0),
        ("1500", "true", 1),
    ],
)
def test_parsing_is_independent_of_split_boundaries(
    spark, tmp_path, configure, block_bytes, compiled, as_batch
):
    configure("spark.sql.codegen.wholeStage", compiled)
    rng = random.Random(3)
    files = {
        f"d_{i}.csv": rng.choice(["", "\N{BYTE ORDER MARK}"]) + random_csv(rng)
        for i in range(8)
    }
    write_files(tmp_path, {name: content.encode() for name, content in files.items()})
    write_files(
        tmp_path, {f"other_{i}.csv": random_csv(rng).encode() for i in range(9)}
    )
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    lines_df = read_text_lines(spark.read, str(tmp_path))
    assert (lines_df.select("block").distinct().count() > 1) == (block_bytes == "1500")

    landing = LandingFolder(spark, str(tmp_path))
    landed = landing.read_batch(lines_df) if as_batch else landing.read()
    configure("spark.sql.files.maxPartitionBytes", "64m")
    actual = landed.table(
        "d", COLUMN_NAMES, ["source_relative_path", "record_no"], numbered=True
    ).collect()

    assert sorted(map(tuple, actual), key=lambda row: row[-2:]) == [
        (*map(record.get, COLUMN_NAMES), name, i)
        for name, content in files.items()
        for i, record in enumerate(parse_with_stdlib(content), start=1)
    ]


def test_hidden_file_parsing_is_independent_of_split_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(overlooked, "BLOCK_BYTES", 100)
    rng = random.Random(5)
    files = {f"_x/d_{i}.csv": "\N{BYTE ORDER MARK}" + random_csv(rng) for i in range(4)}
    files["_x/d_9.csv"] = "a;b\nno line feed;at the end"
    write_files(tmp_path, {name: content.encode() for name, content in files.items()})
    landed = LandingFolder(spark, str(tmp_path)).read()
    actual = landed.table(
        "d", COLUMN_NAMES, ["source_relative_path", "record_no"], numbered=True
    ).collect()
    assert sorted(map(tuple, actual), key=lambda row: row[-2:]) == [
        (*map(record.get, COLUMN_NAMES), name, i)
        for name, content in files.items()
        for i, record in enumerate(parse_with_stdlib(content), start=1)
    ]


def test_single_line_records_are_not_staged(spark, tmp_path):
    raw_dir = write_files(
        tmp_path, {"d_1.csv": ["n", *map(str, range(500)), '"two', 'lines"']}
    )
    df = LandingFolder(spark, raw_dir).read().table("d")
    staged_files = [name for name in df.inputFiles() if name.endswith(".parquet")]
    assert df.count() == 501
    assert sum(spark.read.parquet(name).count() for name in staged_files) < 10


def test_max_rows_scans_only_leading_lines(spark, tmp_path, monkeypatch, configure):
    configure("spark.sql.files.maxPartitionBytes", "100000")
    multiline_value = "x\n" * 10
    files = {
        "1.csv": ["n;a", "0;first"],
        "2.csv": ["n;a", *(f'{i};"{multiline_value}"' for i in range(1, 20_000))],
        "3.csv": ["never read", "1"],
    }
    line_counts, original_scan = [], csv_files.CsvScan

    def counting_scan(whole_files_df, leading_lines_df, *args):
        line_counts.append(whole_files_df.count() + leading_lines_df.count())
        return original_scan(whole_files_df, leading_lines_df, *args)

    monkeypatch.setattr(csv_files, "CsvScan", counting_scan)
    df = read_csv(spark, write_files(tmp_path, files), max_rows=3)
    assert collect_sorted_tuples(df) == [
        ("0", "first"),
        ("1", multiline_value),
        ("2", multiline_value),
    ]
    assert max(line_counts) < 100


def test_invalid_byte_in_extract_is_replaced_without_failing(spark):
    # Synthetic input with intentionally invalid UTF-8.
    extracts = [("bad", b"a\nx\xff\n"), ("good", b"a\ny\n")]
    extracts_df = create_local_dataframe(
        spark, extracts, "dataset_name string, content binary"
    )
    assert collect_sorted_tuples(read_extract_fields(extracts_df), "value") == [
        ("x\N{REPLACEMENT CHARACTER}",),
        ("y",),
    ]


def test_falls_back_to_shuffle_above_broadcast_limits(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(csv_files, "MAX_BROADCAST_BLOCKS", 1)
    monkeypatch.setattr(csv_files, "MAX_BROADCAST_FILES", 1)
    df = read_csv(
        spark,
        write_files(tmp_path, {"1.csv": ["a;b", "1;2"], "2.csv": ["b", '"3', '"']}),
    )
    assert collect_sorted_tuples(df) == [("1", "2"), (None, "3\n")]
    assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def test_unbalanced_quote_does_not_merge_records(spark, tmp_path):
    # Synthetic files with intentionally malformed quoting.
    files = {
        "d_inch.csv": ["a;b", '1;5" pipe', '2;"two', 'lines"', "3;x"],
        "d_open.csv": ["a;b", '4;"never closed', "5;x"],
        "d_twice.csv": ["a;b", '6;"open', "7;x", '8;"open again'],
    }
    landed = LandingFolder(spark, write_files(tmp_path, files)).read()
    values = [b for _, b in collect_sorted_tuples(landed.table("d"))]
    assert values == [
        '5" pipe',
        "two\nlines",
        "x",
        '"never closed',
        "x",
        '"open',
        "x",
        '"open again',
    ]
    assert [
        row[1] for row in collect_sorted_tuples(landed.files, "file_no", "stray_quotes")
    ] == [False, True, True]


def test_long_quoted_fields_are_not_truncated(spark, tmp_path):
    long_text = 'said "a;b" ' * 30_000
    escaped = long_text.replace('"', '""')
    path = write_files(
        tmp_path, {"f.csv": ["a;;a", f'"{escaped}";"{escaped}\n{escaped}";3']}
    )
    df = read_csv(spark, path)
    assert df.columns == ["a", "unnamed_2", "a_3"]
    assert collect_sorted_tuples(df) == [(long_text, f"{long_text}\n{long_text}", "3")]


def test_separator_encoding_and_row_limit_are_configurable(spark, tmp_path):
    path = write_files(
        tmp_path,
        {"f.csv": 'preço|n\n"€|ã"|1\nx|2|surplus\ny|3\nz|4\n'.encode("cp1252")},
    )
    df = read_csv(spark, path, CsvFormat("|", "cp1252"), max_rows=2)
    assert df.columns == ["preço", "n"]
    assert collect_sorted_tuples(df) == [("y", "3"), ("€|ã", "1")]


@pytest.mark.parametrize(
    "options", [{"separator": ";;"}, {"separator": '"'}, {"encoding": "utf-16"}]
)
def test_rejects_unsupported_format_options(options):
    with pytest.raises(ValueError):
        CsvFormat(**options)


def test_manifest_numbers_files_per_domain_in_path_order(spark, tmp_path):
    csv_paths = [
        "a-1/D_1.csv",
        "a/D_1.csv",
        "é 1+2%41/D_final.csv",
        "d_1.csv",
        "plain.csv",
    ]
    ignored_paths = ["a/D_2.CSV", "a/D_3.csv.tmp"]
    raw_dir = write_files(
        tmp_path / "raw [1]", dict.fromkeys(csv_paths + ignored_paths, ["a;b"])
    )
    columns = [
        "source_relative_path",
        "source_parent_folder",
        "reference_date",
        "file_no",
    ]
    assert collect_sorted_tuples(
        LandingFolder(spark, raw_dir).manifest(), *columns
    ) == [
        ("a-1/D_1.csv", "a-1", "1", 2),
        ("a/D_1.csv", "a", "1", 1),
        ("d_1.csv", "raw [1]", "1", 1),
        ("plain.csv", "raw [1]", "plain", None),
        ("é 1+2%41/D_final.csv", "é 1+2%41", "final", 3),
    ]


def test_structure_audit_compares_against_first_file_in_domain(spark, tmp_path):
    files = {
        "d_1.csv": ["a;b;c", "1;2;", "1;2", "", "1;2;3;"],
        "d_2.csv": ["z;c;a;y\r", '1;2;3;"4;5"\r'],
        "d_3.csv": [""],
    }
    assert collect_sorted_tuples(
        audit_structure(LandingFolder(spark, write_files(tmp_path, files)).read())
    ) == [
        ("d_1.csv", "d", "", "", False, 3, 1, 1),
        ("d_2.csv", "d", "y;z", "b", True, 1, 0, 0),
        ("d_3.csv", "d", "", "a;b;c", False, 0, 0, 0),
    ]


def test_uses_per_extract_separator_and_encoding(spark):
    rng = random.Random(4)
    extracts = [
        (
            f"{encoding}{separator}",
            separator,
            encoding,
            (bom + random_csv(rng, separator)).encode(encoding),
        )
        for separator in ";,|\t"
        for encoding, bom in [("utf-8", "\N{BYTE ORDER MARK}"), ("iso-8859-1", "")]
    ]
    extracts_df = create_local_dataframe(
        spark, extracts, "dataset_name string, s string, e string, content binary"
    )
    expected = [cell for extract in extracts for cell in extract_cells(*extract)]
    assert collect_sorted_tuples(
        read_extract_fields(extracts_df, F.col("s"), F.col("e"))
    ) == sorted(expected)


def test_profile_csv_scan_returns_first_records_of_each_extract(spark, medium_tables):
    extracts = pq.read_table(f"{medium_tables}/extract_files.parquet").to_pylist()
    expected = [
        cell for row in extracts for cell in extract_cells(*row.values(), limit=25)
    ]
    assert collect_sorted_tuples(profile_csv_scan(spark, medium_tables)) == sorted(
        expected
    )
