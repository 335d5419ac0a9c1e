"""Read dated CSV files recursively from the landing folder, grouped into domains by file name.

Every file ending in ``.csv`` is included, regardless of its file or folder name prefix.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions import paths
from milepost.operators.frames import alias_columns, create_local_dataframe
from milepost.operators.packed import PackedDatasets
from milepost.runtime.filesystem import FileSystemPath, escape_glob
from milepost.runtime.scratch import stage
from milepost.sources import overlooked
from milepost.sources.csv_files import (
    CsvFormat,
    CsvScan,
    get_header_columns,
    read_lines_with_fixed_splits,
    read_text_lines,
)

_CSV = ".csv"


@dataclass(frozen=True)
class LandedFiles:
    """Scanned landing files. ``files`` holds each file's lineage, sequence number and header."""

    scan: CsvScan
    files: DataFrame

    @cached_property
    def counted_files(self) -> DataFrame:
        """``files`` with their record counts."""
        return stage(self.scan.with_record_counts(self.files))

    @cached_property
    def _layouts(self) -> dict[str, tuple[str, list[str]]]:
        prefix = F.regexp_extract("domain_name", r"^\w*", 0).alias("prefix")
        order = paths.path_order("source_relative_path")
        layouts: dict[str, tuple[str, list[str]]] = {}
        for row in get_header_columns(
            self.files, order, "domain_name", prefix
        ).collect():
            _, columns = layouts.setdefault(row.domain_name, (row.prefix, []))
            if row.column_name is not None:
                columns.append(row.column_name)
        return layouts

    @property
    def domains(self) -> list[str]:
        return sorted(self._layouts)

    def columns(self, domain: str) -> list[str]:
        """Return the column names across the domain's headers, in order of first appearance."""
        return self._layouts.get(domain, ("", []))[1]

    def table(
        self,
        domain: str,
        columns: Sequence[str] | None = None,
        carry: Sequence[Column | str] = (),
        numbered: bool = False,
    ) -> DataFrame:
        """Union a domain's records by column name, as strings. See ``CsvScan.rows``."""
        prefix, header_columns = self._layouts.get(domain, ("", []))
        files = self.files.filter(F.col("domain_name") == domain)
        return self.scan.rows(
            files,
            header_columns if columns is None else columns,
            carry,
            prefix,
            numbered,
        )

    def packed(self, column: str | None = None) -> PackedDatasets:
        """Pack any number of domains into a single query plan, selecting all columns or only
        ``column``. Domains with no matching column are omitted.
        """
        selected = {
            domain: [name for name in self.columns(domain) if column in (None, name)]
            for domain in self.domains
        }
        domains = [domain for domain in selected if selected[domain]]
        projections = create_local_dataframe(
            self.files.sparkSession,
            ((domain, i, selected[domain]) for i, domain in enumerate(domains)),
            "domain_name string, dataset_no int, wanted array<string>",
        )
        records = self.scan.records(self.files.join(projections, "domain_name"))
        schemas = {
            domain: [(name, "string") for name in selected[domain]]
            for domain in domains
        }
        return PackedDatasets(schemas, records.select("dataset_no", "cells"))


@dataclass(frozen=True)
class LandingFolder:
    """Lists, reads and streams the CSV files under ``path``."""

    spark: SparkSession
    path: str
    csv_format: CsvFormat = CsvFormat()

    def exists(self) -> bool:
        return FileSystemPath(self.spark, self.path).exists()

    def all_files(self, suffix: str = "") -> DataFrame:
        """Return each file's lineage, optionally filtered by ``suffix``, without opening files."""
        reader = self.spark.read.format("binaryFile").options(
            **_recursive_read_options(suffix)
        )
        listing = reader.load(escape_glob(self.path)).selectExpr(
            "_metadata.file_path AS file_uri"
        )
        if (unlisted := self._overlooked(suffix)) is not None:
            listing = listing.filter(self._is_plain).unionByName(
                unlisted.select("file_uri")
            )
        return listing.select(*alias_columns(self._lineage))

    def manifest(self) -> DataFrame:
        """Return each CSV file's lineage, whether it is ``accepted`` (has a domain), and
        ``file_no``, its sequence number in path order within the domain.
        """
        files = self.all_files(_CSV)
        accepted = F.col("domain_name") != ""
        return files.withColumns(
            {"accepted": accepted, "file_no": F.when(accepted, _file_number())}
        )

    def read(self, domain: str | None = None) -> LandedFiles:
        """Read all accepted files, or only those in ``domain``. Other files aren't opened."""
        file_filter = (
            F.lit(True) if domain is None else self._lineage["domain_name"] == domain
        )
        scan = self._scan(file_filter)
        return self._parse(
            scan, lambda files: files.withColumn("file_no", _file_number())
        )

    def read_files(self, relative_paths: Sequence[str]) -> LandedFiles:
        """Read only the given files, taking their ``file_no`` from the full manifest."""
        path_column = "source_relative_path"
        scan = self._scan(self._lineage[path_column].isin(*relative_paths))
        file_numbers = self.manifest().select(path_column, "file_no")
        return self._parse(scan, lambda files: files.join(file_numbers, path_column))

    def watch(
        self, notifications_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the lines of accepted files, to be parsed by ``read_batch``.

        Files that Spark skips are included once ``post_notices`` has registered them in
        ``notifications_dir``.
        """
        # By default, a file stream ignores files more than a week older than the newest one seen.
        options = {"maxFileAge": "36500d"}
        options |= {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        self.post_notices(notifications_dir)
        unlisted = overlooked.read_file_notifications(
            self.spark, notifications_dir, **options
        )
        reader = self.spark.readStream.options(
            **options, **_recursive_read_options(_CSV)
        )
        lines = read_text_lines(reader, escape_glob(self.path)).filter(
            _has_domain() & self._is_plain
        )
        return lines.unionByName(overlooked.read_lines(unlisted.filter(_has_domain())))

    def post_notices(self, notifications_dir: str) -> None:
        overlooked.post_notices(self.spark, self.path, _CSV, notifications_dir)

    def read_batch(self, lines: DataFrame) -> LandedFiles:
        """Parse a micro-batch from ``watch``.

        ``file_no`` is null because late-arriving files may sort before these ones.
        """
        scan = CsvScan(None, lines, self.csv_format)
        return self._parse(
            scan, lambda files: files.withColumn("file_no", F.expr("int(NULL)"))
        )

    def _parse(
        self, scan: CsvScan, add_file_no: Callable[[DataFrame], DataFrame]
    ) -> LandedFiles:
        key = paths.file_key(F.col("source_relative_path"))
        files = scan.files().withColumns(self._lineage).withColumn(paths.FILE_KEY, key)
        return LandedFiles(scan, stage(add_file_no(files)))

    def _overlooked(self, suffix: str) -> DataFrame | None:
        files = list(overlooked.find_unlisted_files(self.spark, self.path, suffix))
        return (
            create_local_dataframe(self.spark, files, overlooked.FILE_SCHEMA)
            if files
            else None
        )

    def _scan(self, file_filter: Column) -> CsvScan:
        accepted = _has_domain() & file_filter
        lines = read_lines_with_fixed_splits(
            self.spark, escape_glob(self.path), **_recursive_read_options(_CSV)
        )
        if (unlisted := self._overlooked(_CSV)) is None:
            return CsvScan(lines.filter(accepted), None, self.csv_format)
        unlisted_lines = overlooked.read_lines(unlisted.filter(accepted))
        return CsvScan(
            lines.filter(accepted & self._is_plain), unlisted_lines, self.csv_format
        )

    @property
    def _is_plain(self) -> Column:
        return ~overlooked.is_unlisted_path(self._lineage["source_relative_path"])

    @cached_property
    def _lineage(self) -> dict[str, Column]:
        root = FileSystemPath(self.spark, self.path).absolute_path()
        return paths.lineage(
            paths.relative_path(F.col("file_uri"), root), root.rpartition("/")[2]
        )


def _has_domain() -> Column:
    return F.locate("_", "uri_name", 2) > 0


def _recursive_read_options(suffix: str) -> dict[str, str]:
    return {"recursiveFileLookup": "true", "pathGlobFilter": f"*{suffix}"}


def _file_number() -> Column:
    window = Window.partitionBy("domain_name").orderBy(
        paths.path_order("source_relative_path")
    )
    return F.row_number().over(window)
