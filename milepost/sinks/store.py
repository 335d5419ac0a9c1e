"""A store of Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes existing data before writing and covers only one table at a time.
Here every write goes to a new folder, and a versioned JSON commit file then lists each table's
folders. Until that file exists, readers see the previous version, even if the writer fails. The
commit file also holds the writer's progress markers, so data and progress are committed together.

A store supports a single writer at a time; a concurrent writer fails on commit.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.operators.frames import create_local_dataframe
from milepost.operators.joins import skew_safe_join
from milepost.runtime.filesystem import (
    FileSystemPath,
    ManagedFolder,
    escape_glob,
    safe_folder_name,
)
from milepost.runtime.scratch import COMPACT_PARQUET_OPTIONS, scratch_path
from milepost.runtime.threads import map_concurrently


@dataclass(frozen=True)
class StoredTable:
    """Table metadata in a commit file. Folder paths are relative, so the store can be moved."""

    schema: str
    folders: list[str]
    row_count: int = 0
    highest_key: int = 0


class Snapshot:
    """A store's tables and progress markers (``marks``) as of one commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.version = self._latest_version()
        state = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self.tables = {
            name: StoredTable(**meta) for name, meta in state.get("tables", {}).items()
        }
        self.marks: dict[str, Any] = state.get("marks", {})

    def has(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        if not self.has(name):
            raise FileNotFoundError(f"No table {name} in {self.root}")
        return self._read_folders(name, self.tables[name].folders)

    def folders_with(self, name: str, keys: DataFrame) -> list[str]:
        """Return the table's folders that contain a row matching any row of ``keys``."""
        if not self.tables[name].folders:
            return []
        folder = F.expr("element_at(split(_metadata.file_path, '/'), -2) AS _folder")
        stored_keys = self.read(name).select(*keys.columns, folder)
        matched = (
            skew_safe_join(stored_keys, keys, keys.columns, "left_semi")
            .select("_folder")
            .distinct()
        )
        return [
            f"{safe_folder_name(name)}/{folder_name}"
            for (folder_name,) in matched.collect()
        ]

    def next_key(self, name: str) -> int:
        """Return the highest key written to the table plus one."""
        return self.tables[name].highest_key + 1 if self.has(name) else 1

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        schema = self.tables[name].schema
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        paths = (escape_glob(f"{self.root}/{folder}") for folder in folders)
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit_file(self, version: int) -> FileSystemPath:
        return FileSystemPath(self.spark, f"{self.root}/_commits/{version:010d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; gap-free numbering avoids a listing."""
        version, step = 0, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


class Transaction(Snapshot):
    """A set of changes that is isolated until ``commit``. Tables may be written concurrently."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._unpublished: list[ManagedFolder] = []

    def create_if_absent(self, name: str, schema: str) -> None:
        self.tables.setdefault(name, StoredTable(schema, []))

    def replace(self, name: str, rows: DataFrame, key: str | None = None) -> None:
        """Overwrite the table with ``rows``, recording the maximum ``key`` for ``next_key``."""
        self._write(name, StoredTable(rows.schema.toNullable().toDDL(), []), rows, key)

    def append(self, name: str, rows: DataFrame, key: str | None = None) -> None:
        """Append ``rows``, matching columns by name and creating the table if needed."""
        self.create_if_absent(name, rows.schema.toNullable().toDDL())
        table = self.tables[name]
        self._write(name, table, rows.to(StructType.fromDDL(table.schema)), key)

    def take_out(self, name: str, folders: list[str]) -> DataFrame:
        """Detach ``folders`` from the table and return their rows to be updated and re-appended."""
        table = self.tables[name]
        rows = self._read_folders(name, folders)
        remaining = [folder for folder in table.folders if folder not in folders]
        row_count = table.row_count - rows.count() if remaining else 0
        self.tables[name] = StoredTable(
            table.schema, remaining, row_count, table.highest_key
        )
        return rows

    def compact(self, name: str) -> None:
        """Rewrite a table's rows, unchanged, into one folder of evenly sized files."""
        table = self.tables[name]
        empty_table = StoredTable(table.schema, [], highest_key=table.highest_key)
        self._write(name, empty_table, self.read(name).hint("rebalance"), None)

    def commit(self) -> None:
        tables = {name: asdict(table) for name, table in self.tables.items()}
        state = json.dumps({"tables": tables, "marks": self.marks}, indent=1)
        # The commit may succeed even if the write raises, so its folders must no longer be deleted.
        self._unpublished.clear()
        self._commit_file(self.version + 1).create_text(state)
        self.version += 1

    def discard(self) -> None:
        """Delete the uncommitted folders written by this transaction."""
        while self._unpublished:
            self._unpublished.pop().remove()

    def _write(
        self, name: str, base_table: StoredTable, rows: DataFrame, key: str | None
    ) -> None:
        folder = ManagedFolder(
            self.spark, f"{self.root}/{safe_folder_name(name)}", f"v{self.version + 1}"
        )
        self._unpublished.append(folder)
        metric_exprs = F.count("*").alias("row_count"), F.max(key or F.lit(0)).alias(
            "highest_key"
        )
        observation = Observation()
        is_numeric = all(
            dtype in ("int", "bigint", "boolean") for _, dtype in rows.dtypes
        )
        options = COMPACT_PARQUET_OPTIONS if is_numeric else {}
        rows.observe(observation, *metric_exprs).write.options(**options).parquet(
            folder.path
        )
        metrics = observation.get
        new_folders = (
            [f"{safe_folder_name(name)}/{folder.name}"] if metrics["row_count"] else []
        )
        self.tables[name] = StoredTable(
            base_table.schema,
            base_table.folders + new_folders,
            base_table.row_count + metrics["row_count"],
            max(base_table.highest_key, metrics["highest_key"] or 0),
        )


@dataclass(frozen=True)
class TableStore:
    """Versioned tables under one root folder."""

    spark: SparkSession
    root: str

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Use one snapshot for consistent reads of related tables."""
        return Snapshot(self.spark, self.root)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction whose uncommitted changes are rolled back on exit."""
        txn = Transaction(self.spark, self.root)
        try:
            yield txn
        finally:
            txn.discard()

    def compact(self, max_folders: int = 16) -> None:
        """Compact tables that appends have fragmented into more than ``max_folders`` folders."""
        with self.transaction() as txn:
            fragmented = [
                name
                for name, table in txn.tables.items()
                if len(table.folders) > max_folders
            ]
            if fragmented:
                map_concurrently(self.spark, txn.compact, fragmented)
                txn.commit()

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by the latest commit, for a retention job to expire.

        The store doesn't delete them, because a reader may still be using an older snapshot.
        """
        superseded = []
        for name, table in self.snapshot().tables.items():
            parent = safe_folder_name(name)
            folders = (
                f"{parent}/{n}"
                for n in FileSystemPath(self.spark, f"{self.root}/{parent}").names()
            )
            superseded += [
                f"{self.root}/{path}" for path in folders if path not in table.folders
            ]
        return sorted(superseded)


def open_store(spark: SparkSession, root: str | None = None) -> TableStore:
    """Open the store at ``root``, or a new one in scratch space for a trial run."""
    return TableStore(spark, root or scratch_path(spark, "store"))
