"""Read CSV files with per-file headers, splitting large files across tasks.

Spark's CSV source applies one header to all files by position, can't distinguish missing fields
from empty ones, and can't split a file whose fields may contain line breaks. Files are therefore
read with the splittable text source. A first pass counts unpaired quotes per block to find record
boundaries. A second pass stages only the headers, multiline records and record counts. All other
lines are parsed directly from the source files.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from milepost.functions import csv_text
from milepost.functions.paths import path_order, relative_path
from milepost.functions.sqltext import literal, literals
from milepost.functions.text import NULL_TOKENS, null_if_token_sql
from milepost.operators.frames import create_local_dataframe, stack
from milepost.operators.joins import skew_safe_join
from milepost.operators.ordering import ROW_BITS
from milepost.runtime.scratch import stage, stage_with_metrics

# Block and file metadata is broadcast up to these limits to avoid shuffling every line.
# Each count corresponds to about 200 MB; a million default-sized blocks cover 128 TB.
MAX_BROADCAST_BLOCKS = 1_000_000
MAX_BROADCAST_FILES = 300_000
MAX_BROADCAST_HEADER_BYTES = 50 << 20

# Initial line size estimate for row-limited reads. More input is read if needed.
_TYPICAL_LINE_BYTES = 256


@dataclass(frozen=True)
class CsvFormat:
    """CSV options. ``encoding`` must be UTF-8 or single-byte extended ASCII, e.g. ``iso-8859-1``.

    ``lower_headers`` lowercases column names, so names that differ only in case across files map
    to the same column. Within a single file, they remain separate columns.
    """

    separator: str = ";"
    encoding: str = "utf-8"
    null_tokens: tuple[str, ...] = NULL_TOKENS
    lower_headers: bool = False

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(f"{self.separator!r} can't separate fields")
        if not self._is_utf8 and not _is_single_byte(self.encoding):
            raise ValueError(
                f"{self.encoding} is neither UTF-8 nor a single-byte encoding"
            )

    @property
    def _is_utf8(self) -> bool:
        return codecs.lookup(self.encoding).name in ("utf-8", "utf-8-sig")

    def decode(self, raw: Column) -> Column:
        """Decode bytes to text, replacing invalid bytes with U+FFFD."""
        if self._is_utf8:
            return F.make_valid_utf8(raw.cast("string"))
        non_ascii = bytes(range(128, 256))
        latin1 = non_ascii.decode("iso-8859-1")
        target = non_ascii.decode(self.encoding, "replace")
        text = F.decode(raw.cast("binary"), "iso-8859-1")
        return text if latin1 == target else F.translate(text, latin1, target)


def _is_single_byte(encoding: str) -> bool:
    decoder = codecs.getincrementaldecoder(encoding)("replace")
    characters = [decoder.decode(bytes([byte])) for byte in range(256)]
    return all(characters) and characters[:128] == list(map(chr, range(128)))


def read_text_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read raw lines along with their source file and block offset."""
    return reader.text(paths, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_uri",
        "_metadata.file_name AS uri_name",
        "_metadata.file_block_start AS block",
        "value",
    )


def read_lines_with_fixed_splits(
    spark: SparkSession, paths: str, **options: str
) -> DataFrame:
    """Run ``read_text_lines`` with a fixed block size and one block per task.

    Block size and task assignment normally depend on the cluster and the other input files. Fixing
    them gives a line the same position within its task on every pass, whichever files are selected.
    """
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        if scan_session.conf.isModifiable(name) or not name.startswith("spark."):
            scan_session.conf.set(name, value)
    block_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    scan_session.conf.set("spark.sql.files.openCostInBytes", block_bytes)
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    lines = read_text_lines(scan_session.read.options(**options), paths)
    # The union binds the result to the caller's session, while the scan keeps its own config.
    return create_local_dataframe(spark, [], lines.schema.toDDL()).union(lines)


class CsvScan:
    """A multi-pass scan of CSV headers and records. The files must not change while being read.

    ``lines`` must come from ``read_lines_with_fixed_splits`` and are never copied.
    ``lines_to_stage``, such as a streaming micro-batch, are read once and staged. ``truncated_uri``
    identifies a file of which only a prefix was read, so its last record may be incomplete.
    """

    def __init__(
        self,
        lines: DataFrame | None,
        lines_to_stage: DataFrame | None = None,
        csv_format: CsvFormat = CsvFormat(),
        truncated_uri: str = "",
    ) -> None:
        self.format = csv_format
        self._separator = literal(csv_format.separator)
        self._lines = lines
        self._staged = (
            None
            if lines_to_stage is None
            else stage(self._describe_lines(lines_to_stage))
        )
        annotated = self._described(F.lit(True))
        self._blocks, counts = stage_with_metrics(
            _compute_block_offsets(annotated, truncated_uri),
            blocks=F.count("*"),
            files=F.count_if("is_first_block"),
        )
        self._has_few_blocks = counts["blocks"] <= MAX_BROADCAST_BLOCKS
        self._gathered, sizes = stage_with_metrics(
            self._gather(self._placed(annotated)),
            names=F.expr("zeroifnull(sum(if(is_header, octet_length(text), 0)))"),
        )
        self._has_few_files = (
            counts["files"] <= MAX_BROADCAST_FILES
            and sizes["names"] <= MAX_BROADCAST_HEADER_BYTES
        )

    def files(self) -> DataFrame:
        """Return each file's ``file_uri``, ``uri_name``, ``header`` and ``stray_quotes`` flag.

        A file with unbalanced quotes is parsed as one record per line, so that a stray quote
        can't merge the following lines into one record.
        """
        first_blocks = self._blocks.filter("is_first_block")
        headers = self._gathered.filter("is_header").select(
            "file_uri", self._header_names()
        )
        return first_blocks.join(headers, "file_uri", "left").selectExpr(
            "file_uri",
            "uri_name",
            "coalesce(header, array()) AS header",
            "stray_quotes",
        )

    def with_record_counts(self, files: DataFrame) -> DataFrame:
        """Add counts of all records and those with too few or too many fields to ``files()``."""
        widths = self._gathered.filter("NOT is_header").select(
            "file_uri", "width", "count"
        )
        return (
            files.join(widths, "file_uri", "left")
            .groupBy(*files.columns)
            .agg(
                F.expr("sum(coalesce(count, 0)) AS record_count"),
                F.expr("sum(if(width < size(header), count, 0)) AS short_records"),
                F.expr("sum(if(width > size(header), count, 0)) AS surplus_records"),
            )
        )

    def rows(
        self,
        files: DataFrame,
        columns: Sequence[str],
        carry: Sequence[Column | str] = (),
        name_prefix: str = "",
        numbered: bool = False,
    ) -> DataFrame:
        """Unpack ``records`` into ``columns``, followed by the passthrough columns in ``carry``."""
        requested = files.withColumn("wanted", F.expr(f"array({literals(columns)})"))
        values = (
            F.expr(f"get(cells, {i})").alias(name) for i, name in enumerate(columns)
        )
        return self.records(requested, name_prefix, numbered).select(*values, *carry)

    def records(
        self, files: DataFrame, name_prefix: str = "", numbered: bool = False
    ) -> DataFrame:
        """Parse the records of ``files``: rows of ``files()`` plus a ``wanted`` column name array.

        ``cells`` holds the requested fields; missing fields and null tokens become null. Records
        with more fields than their header are dropped. Each record also has its file's columns, its
        starting ``line_no`` and, if ``numbered``, a gap-free ``record_no`` within the file.
        ``name_prefix`` is a ``uri_name`` prefix shared by the files, used to prune other files.
        """
        layouts = files.selectExpr(
            "* EXCEPT (uri_name)",
            "transform(wanted, name -> int(array_position(header, string(name))) - 1) AS places",
            "size(header) AS header_width",
        )
        has_prefix = F.col("uri_name").startswith(name_prefix)
        multiline = self._gathered.filter(
            has_prefix & F.expr("span IS NOT NULL AND NOT is_header")
        )
        single_line = self._placed(self._described(has_prefix)).filter(
            "NOT is_special AND NOT blank"
        )
        record_columns = ["file_uri", "uri_name", "block", "line_no", "text", "width"]
        candidates = single_line.select(record_columns).union(
            multiline.select(record_columns)
        )
        joined = skew_safe_join(
            candidates, layouts, ["file_uri"], "inner", known_small=self._has_few_files
        )
        valid_records = joined.filter("width <= header_width")
        value_sql = null_if_token_sql("get(fields, place)", self.format.null_tokens)
        return (
            (_number_within_files(valid_records) if numbered else valid_records)
            .selectExpr(
                "*", f"{csv_text.split_fields('text', self._separator)} AS fields"
            )
            .selectExpr("*", f"transform(places, place -> {value_sql}) AS cells")
        )

    def _described(self, condition: Column) -> DataFrame:
        parts = [] if self._staged is None else [self._staged.filter(condition)]
        if self._lines is not None:
            parts.append(self._describe_lines(self._lines.filter(condition)))
        return stack(parts)

    def _placed(self, annotated: DataFrame) -> DataFrame:
        blocks = F.broadcast(self._blocks) if self._has_few_blocks else self._blocks
        return _assign_line_positions(annotated, blocks)

    def _describe_lines(self, lines: DataFrame) -> DataFrame:
        """Decode lines and annotate them with parsing metadata.

        ``turns`` marks a quote toggle: an unpaired quote that can open or close a field. Other
        unpaired quotes are treated as literal text.
        """
        unpaired = csv_text.has_unpaired_quote("text")
        annotated = (
            lines.withColumn("text", self.format.decode(F.col("value")))
            .selectExpr(
                "* EXCEPT (value)",
                f"{csv_text.is_blank('text')} AS blank",
                f"{csv_text.field_count('text', self._separator)} AS width",
                f"{unpaired} AND {csv_text.opens_quoted_field('text', self._separator)} AS opens",
                f"{unpaired} AND {csv_text.closes_quoted_field('text', self._separator)} AS closes",
            )
            .withColumn("turns", F.expr("opens OR closes"))
        )
        return _count_quote_toggles(annotated)

    def _gather(self, lines: DataFrame) -> DataFrame:
        """Assemble headers and multiline records, and count the remaining records by file and
        number of fields.
        """
        fragments = "collect_list(if(is_special, struct(line_no, text), NULL))"
        return (
            lines.filter("is_special OR NOT blank")
            .groupBy(
                "file_uri",
                "uri_name",
                "span",
                F.expr("if(is_special, NULL, width) AS width"),
            )
            .agg(
                F.min("block").alias("block"),
                F.min("line_no").alias("line_no"),
                F.bool_or("is_header").alias("is_header"),
                F.expr(f"array_join(sort_array({fragments}).text, chr(10)) AS text"),
                F.expr("greatest(count_if(NOT is_special), 1) AS count"),
            )
            .withColumn(
                "width",
                F.coalesce(
                    "width", F.expr(csv_text.field_count("text", self._separator))
                ),
            )
        )

    def _header_names(self) -> Column:
        """Parse the header, adding a position suffix to preserve unnamed and duplicate columns."""
        line = "lower(text)" if self.format.lower_headers else "text"
        names = csv_text.split_fields(line, self._separator)
        needs_suffix = f"name = '' OR array_position({names}, name) <= no"
        renamed = "concat(if(name = '', 'unnamed', name), '_', no + 1)"
        return F.expr(
            f"transform({names}, (name, no) -> if({needs_suffix}, {renamed}, name)) AS header"
        )


def _count_quote_toggles(lines: DataFrame) -> DataFrame:
    """Add each line's ``position`` and prior quote toggle count (``turns_before``) within its task.

    To avoid a shuffle, lines are numbered twice, the second time with every toggling line
    duplicated. The difference between the two numbers grows by one at each toggle.
    """
    row_index = F.expr(f"monotonically_increasing_id() % {1 << ROW_BITS}L")
    return (
        lines.withColumn("position", row_index)
        .withColumn("copy", F.expr("explode(if(turns, array(0, 1), array(0)))"))
        .withColumn("turns_before", row_index - F.col("position"))
        .filter("copy = 0")
        .drop("copy")
    )


def _compute_block_offsets(lines: DataFrame, truncated_uri: str) -> DataFrame:
    """Compute per-block offsets that make task-local positions and toggle counts file-relative."""
    blocks = lines.groupBy("file_uri", "uri_name", "block").agg(
        F.expr("count(*) AS lines"),
        F.expr("count_if(turns) AS turns"),
        F.expr("min(position) AS first_position"),
        F.expr("min(turns_before) AS first_turns"),
        F.expr("min(if(blank, NULL, position)) AS first_filled"),
        F.expr(
            "every(NOT turns OR if(turns_before % 2 = 0, opens, closes)) AS fits_even_shift"
        ),
        F.expr(
            "every(NOT turns OR if(turns_before % 2 = 0, closes, opens)) AS fits_odd_shift"
        ),
    )
    running_window = "OVER (PARTITION BY file_uri ORDER BY block)"
    file_window = "OVER (PARTITION BY file_uri)"
    offsets = blocks.selectExpr(
        "*",
        f"sum(lines) {running_window} - lines - first_position + 1 AS line_shift",
        f"sum(turns) {running_window} - turns - first_turns AS turn_shift",
    )
    quotes_alternate = (
        f"every(if(turn_shift % 2 = 0, fits_even_shift, fits_odd_shift)) {file_window}"
    )
    has_unclosed_quote = (
        f"sum(turns) {file_window} % 2 = 1 AND file_uri != {literal(truncated_uri)}"
    )
    return offsets.selectExpr(
        "file_uri",
        "uri_name",
        "block",
        "line_shift",
        "turn_shift",
        f"block = min(block) {file_window} AS is_first_block",
        f"min(first_filled + line_shift) {file_window} AS header_line",
        f"{has_unclosed_quote} OR NOT {quotes_alternate} AS stray_quotes",
    )


def _assign_line_positions(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``line_no``, ``is_header`` and ``span``, the ID shared by a multiline record's lines."""
    toggles = "(turns_before + turn_shift)"
    return lines.join(blocks.drop("uri_name"), ["file_uri", "block"]).selectExpr(
        "*",
        "position + line_shift AS line_no",
        "position + line_shift <=> header_line AS is_header",
        f"if(NOT stray_quotes AND (turns OR {toggles} % 2 = 1), {toggles} div 2, NULL) AS span",
        "span IS NOT NULL OR is_header AS is_special",
    )


def _number_within_files(records: DataFrame) -> DataFrame:
    """Add a per-file ``record_no``, computed by block so large files are numbered in parallel."""
    block_keys = ["file_uri", "block"]
    offset = F.sum("count").over(
        Window.partitionBy("file_uri").orderBy("block")
    ) - F.col("count")
    offsets = stage(
        records.groupBy(*block_keys)
        .count()
        .select(*block_keys, offset.alias("earlier"))
    )
    block_row_no = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy("line_no")
    )
    return records.join(offsets, block_keys).withColumn(
        "record_no", F.col("earlier") + block_row_no
    )


def read_csv(
    spark: SparkSession,
    path: str,
    csv_format: CsvFormat = CsvFormat(),
    max_rows: int | None = None,
) -> DataFrame:
    """Read a CSV file, folder or glob into one DataFrame of strings, aligning columns by name.

    If ``max_rows`` is set, only the first ``max_rows`` records are returned. Little input beyond
    those is scanned, and the schema includes only columns from the scanned files.
    """
    lines = read_lines_with_fixed_splits(spark, path, recursiveFileLookup="true")
    if max_rows is None:
        return _scan_to_dataframe(CsvScan(lines, None, csv_format))
    sort_keys = [_file_order().alias("_file_order"), F.col("line_no").alias("_line_no")]
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    for full_file_lines, head_lines, truncated_uri in _iter_growing_prefixes(
        lines, listing, 2 * max_rows + 2
    ):
        rows = _scan_to_dataframe(
            CsvScan(full_file_lines, head_lines, csv_format, truncated_uri), sort_keys
        )
        if not truncated_uri or rows.count() > max_rows:
            break
    return (
        rows.orderBy("_file_order", "_line_no")
        .limit(max_rows)
        .drop("_file_order", "_line_no")
    )


def _file_order() -> Column:
    return path_order(relative_path(F.col("file_uri"), "/"))


def _scan_to_dataframe(scan: CsvScan, carry: Sequence[Column] = ()) -> DataFrame:
    files = stage(scan.files())
    columns = [
        row.column_name
        for row in get_header_columns(files, _file_order()).dropna().collect()
    ]
    return scan.rows(files, columns, carry)


def _iter_growing_prefixes(
    lines: DataFrame, listing: DataFrame, count: int
) -> Iterator[tuple[DataFrame, DataFrame | None, str]]:
    """Yield progressively larger prefixes of the input, ending with the full input.

    Each item is (lines of complete files, first lines of the next file, that file's URI).
    """
    files = listing.selectExpr("_metadata.file_path AS file_uri", "length")
    sorted_files = (
        files.select("*", _file_order().alias("order"))
        .orderBy("order")
        .toLocalIterator()
    )
    cumulative_bytes = 0
    for file in sorted_files:
        cumulative_bytes += file.length
        while cumulative_bytes >= count * _TYPICAL_LINE_BYTES:
            head_lines = (
                lines.filter(F.col("file_uri") == file.file_uri)
                .coalesce(1)
                .limit(count)
            )
            yield lines.filter(
                _file_order() < F.lit(file.order)
            ), head_lines, file.file_uri
            count *= 8
    yield lines, None, ""


def get_header_columns(
    files: DataFrame, order: Column | str, *group_by: Column | str
) -> DataFrame:
    """Return each distinct ``column_name`` in the files' headers, in order of first appearance.

    A file without a header produces a null name, so that its group is still listed.
    """
    names = files.select(
        "*", F.posexplode_outer("header").alias("column_no", "column_name")
    )
    first_seen = F.min(F.struct(order, "column_no")).alias("first_seen")
    distinct_names = names.groupBy(*group_by, "column_name").agg(first_seen)
    return (
        distinct_names.coalesce(1).sortWithinPartitions("first_seen").drop("first_seen")
    )
