"""Raw to silver: ingest landed CSV files into one Parquet dataset per domain.

Values stay strings and duplicates are kept. Lineage and source position columns are added, and
domains that have cleaning rules are cleaned. Each file also gets a JSON metadata document.

No source column is dropped. One whose name collides with a column that silver adds, or with a case
variant of itself, is stored under an alias, which the file's metadata records in ``stored_as``.
"""

from __future__ import annotations

import itertools
import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from milepost.cleaning.rules import clean, get_cleaning_rules
from milepost.domains import DOMAINS
from milepost.functions.paths import FILE_KEY, LINEAGE_COLUMNS
from milepost.runtime.scratch import scratch_scope
from milepost.runtime.threads import (
    MAX_CONCURRENT_ACTIONS,
    map_concurrently,
    run_concurrently,
)
from milepost.sinks.silver import Replace, clear_file, write_by_file
from milepost.sources.csv_files import CsvFormat
from milepost.sources.landing import LandedFiles, LandingFolder
from milepost.sources.silver import ORIGIN_COLUMNS, collision_alias, list_stored_columns

logger = logging.getLogger(__name__)

# How every file is read, as recorded in its metadata.
READ_STRATEGY = "All columns loaded as string from CSV"

_ADDED_COLUMNS = (*LINEAGE_COLUMNS, *ORIGIN_COLUMNS, FILE_KEY)

# Cleaning rules and gold depend on these exact names, so they take precedence over case variants.
_KNOWN_COLUMNS = {name for domain in DOMAINS for name in domain.columns}


@dataclass(frozen=True)
class IngestReport:
    """Rows written per domain, and the skipped or malformed files by relative path."""

    rows_by_domain: dict[str, int] = field(default_factory=dict)
    without_domain: list[str] = field(default_factory=list)
    surplus_records: dict[str, int] = field(default_factory=dict)
    stray_quotes: list[str] = field(default_factory=list)

    def log(self) -> None:
        for domain, row_count in self.rows_by_domain.items():
            logger.info("%s: %d rows", domain, row_count)
        for path in self.without_domain:
            logger.warning("%s: not ingested, because its name has no domain", path)
        for path, count in self.surplus_records.items():
            logger.warning("%s: %d records with too many fields left out", path, count)
        for path in self.stray_quotes:
            logger.warning(
                "%s: quotes don't pair up, so each line was read as a record", path
            )


@dataclass(frozen=True)
class Ingestion:
    """Loads from one landing folder into one silver layer.

    ``aliases`` maps domains to the names whose cleaning rules they should use. Every load is
    idempotent; ``load_no`` is stored with the rows that it writes.
    """

    spark: SparkSession
    raw_dir: str
    silver_dir: str
    metadata_dir: str
    csv_format: CsvFormat = CsvFormat()
    aliases: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        """Reject overlapping folders, because a load overwrites a domain's entire folder."""
        folders = [
            path.rstrip("/") + "/"
            for path in (self.raw_dir, self.silver_dir, self.metadata_dir)
        ]
        if any(
            child.startswith(parent)
            for child, parent in itertools.permutations(folders, 2)
        ):
            raise ValueError("The raw, silver and metadata folders must lie apart")

    @cached_property
    def landing(self) -> LandingFolder:
        return LandingFolder(self.spark, self.raw_dir, self.csv_format)

    def run(self, load_no: int = 1) -> IngestReport:
        """Overwrite the dataset of every domain that has files. A no-op if there are no files."""
        if not self.landing.exists():
            logger.warning("Nothing has landed: there is no folder %s", self.raw_dir)
            return IngestReport()
        with scratch_scope(self.spark):
            landed, paths_without_domain = run_concurrently(
                self.spark,
                self.landing.read,
                lambda: _collect_paths(self.landing.manifest().filter("NOT accepted")),
            )
            return self._load(
                landed, landed.domains, Replace.DOMAIN, load_no, paths_without_domain
            )

    def reload_domain(self, domain: str, load_no: int = 1) -> IngestReport:
        """Overwrite one domain's dataset from its current files, even if there are none."""
        with scratch_scope(self.spark):
            return self._load(
                self.landing.read(domain), [domain], Replace.DOMAIN, load_no
            )

    def reload_files(
        self, relative_paths: Sequence[str], load_no: int = 1
    ) -> IngestReport:
        """Overwrite the rows and metadata of the given files only."""
        with scratch_scope(self.spark):
            landed = self.landing.read_files(relative_paths)
            if unknown_paths := sorted(
                set(relative_paths) - set(_collect_paths(landed.files))
            ):
                raise FileNotFoundError(
                    f"Not CSV files of a domain in {self.raw_dir}: {unknown_paths}"
                )
            return self.store_files(landed, load_no)

    def describe(self) -> IngestReport:
        """Write only the file metadata, to inspect a delivery before loading it."""
        with scratch_scope(self.spark):
            landed = self.landing.read()
            renames = self._renames(landed, landed.domains, Replace.DOMAIN)
            self._write_descriptions(landed, renames, Replace.DOMAIN)
            return _build_ingest_report(landed)

    def store_files(self, landed: LandedFiles, load_no: int) -> IngestReport:
        """Write already-read files to silver, replacing any earlier load of them."""
        report = self._load(landed, landed.domains, Replace.FILES, load_no)
        empty_files_df = landed.counted_files.filter("record_count = surplus_records")
        for batch in itertools.batched(
            empty_files_df.toLocalIterator(), MAX_CONCURRENT_ACTIONS
        ):
            map_concurrently(self.spark, self._clear, batch)
        return report

    def _clear(self, file: Row) -> None:
        clear_file(self.spark, self.silver_dir, file.domain_name, file[FILE_KEY])

    def _renames(
        self, landed: LandedFiles, domains: Sequence[str], scope: Replace
    ) -> dict[str, dict[str, str]]:
        def resolve_renames(domain: str) -> tuple[str, dict[str, str]]:
            is_incremental = scope is Replace.FILES
            stored_cols = (
                list_stored_columns(self.spark, self.silver_dir, domain)
                if is_incremental
                else []
            )
            added_cols = [
                *_ADDED_COLUMNS,
                *get_cleaning_rules(domain, self.aliases).indicators,
            ]
            return domain, _resolve_column_aliases(
                landed.columns(domain), stored_cols, added_cols
            )

        return dict(map_concurrently(self.spark, resolve_renames, domains))

    def _load(
        self,
        landed: LandedFiles,
        domains: Sequence[str],
        scope: Replace,
        load_no: int,
        paths_without_domain: Sequence[str] = (),
    ) -> IngestReport:
        renames = self._renames(landed, domains, scope)

        def write_rows(domain: str) -> None:
            df = _rows_with_lineage(landed, domain, renames[domain], load_no)
            cleaned_df = clean(df, domain, self.aliases)
            write_by_file(cleaned_df, "parquet", self.silver_dir, domain, scope)

        def report_and_write_metadata() -> IngestReport:
            report = _build_ingest_report(landed, paths_without_domain)
            self._write_descriptions(landed, renames, scope)
            return report

        report, _ = run_concurrently(
            self.spark,
            report_and_write_metadata,
            lambda: map_concurrently(self.spark, write_rows, domains),
        )
        report.log()
        return report

    def _write_descriptions(
        self,
        landed: LandedFiles,
        renames: Mapping[str, Mapping[str, str]],
        scope: Replace,
    ) -> None:
        files_df = landed.counted_files

        def write_metadata(domain: str) -> None:
            metadata_df = _describe_files(
                files_df, domain, renames[domain], self.aliases
            )
            write_by_file(metadata_df, "json", self.metadata_dir, domain, scope)

        map_concurrently(self.spark, write_metadata, renames)


def _resolve_column_aliases(
    source_cols: Sequence[str], stored_cols: Sequence[str], added_cols: Sequence[str]
) -> dict[str, str]:
    """Map each source column that has a name collision to its alias.

    Spark resolves column names case-insensitively. A variant already in ``stored_cols`` keeps its
    name, and among several new variants the lower-case one takes precedence.
    """
    canonical_names = {
        name.lower(): name
        for name in (*sorted(source_cols), *stored_cols, *_KNOWN_COLUMNS)
    }
    return {
        name: collision_alias(name)
        for name in source_cols
        if name.lower() in added_cols
        or canonical_names[name.lower()] != name
        or collision_alias(name) in stored_cols
    }


def _rows_with_lineage(
    landed: LandedFiles, domain: str, renames: Mapping[str, str], load_no: int
) -> DataFrame:
    origin_cols = zip(
        (F.col("file_no"), F.col("line_no"), F.lit(load_no)),
        ORIGIN_COLUMNS,
        strict=True,
    )
    added_cols = [
        *LINEAGE_COLUMNS,
        *(value.alias(name) for value, name in origin_cols),
        FILE_KEY,
    ]
    stored_names = (renames.get(name, name) for name in landed.columns(domain))
    return landed.table(domain, carry=added_cols).toDF(*stored_names, *_ADDED_COLUMNS)


def _describe_files(
    file_counts_df: DataFrame,
    domain: str,
    renames: Mapping[str, str],
    aliases: Mapping[str, str],
) -> DataFrame:
    """Build per-file metadata for a domain: valid row count, and source plus added columns."""
    rename_literals = map(F.lit, itertools.chain(*renames.items()))
    rename_map = F.create_map(*rename_literals).cast("map<string, string>")
    added_cols = F.lit(
        [*LINEAGE_COLUMNS, *get_cleaning_rules(domain, aliases).indicators]
    )
    files_df = file_counts_df.filter(F.col("domain_name") == domain)
    return files_df.withColumn("columns", F.array_union("header", added_cols)).select(
        "source_file_name",
        "source_relative_path",
        "source_parent_folder",
        F.expr("record_count - surplus_records AS row_count"),
        F.size("columns").alias("column_count"),
        "columns",
        F.expr(
            "map_from_arrays(columns, array_repeat('string', size(columns))) AS loaded_schema"
        ),
        F.lit(READ_STRATEGY).alias("read_strategy"),
        "header",
        F.map_filter(
            rename_map, lambda name, _: F.array_contains("header", name)
        ).alias("stored_as"),
        FILE_KEY,
    )


def _collect_paths(files_df: DataFrame) -> list[str]:
    return sorted(path for (path,) in files_df.select("source_relative_path").collect())


def _build_ingest_report(
    landed: LandedFiles, paths_without_domain: Sequence[str] = ()
) -> IngestReport:
    """Aggregate row counts per domain, listing individual files only if they have warnings."""
    malformed_path = F.expr(
        "if(surplus_records > 0 OR stray_quotes, source_relative_path, NULL) AS path"
    )
    stats = (
        landed.counted_files.groupBy("domain_name", malformed_path, "stray_quotes")
        .agg(
            F.expr("sum(record_count - surplus_records) AS kept"),
            F.expr("sum(surplus_records) AS surplus"),
        )
        .collect()
    )
    rows_by_domain: Counter[str] = Counter()
    for row in stats:
        rows_by_domain[row.domain_name] += row.kept
    return IngestReport(
        dict(sorted(rows_by_domain.items())),
        list(paths_without_domain),
        dict(sorted((row.path, row.surplus) for row in stats if row.surplus)),
        sorted(row.path for row in stats if row.stray_quotes),
    )
