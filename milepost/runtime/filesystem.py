"""File utilities built on the Hadoop FileSystem API, so they work wherever Spark can write."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import SparkSession


class FileSystemPath:
    """A file or folder on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def qualified(self) -> str:
        """Return the path with scheme and host, so it resolves identically on every node."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        path = self.absolute_path()
        return self.qualified().removesuffix(path) + quote(path)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of entries in this folder that match a glob pattern."""
        if not self.exists():
            return []
        return [status.getPath().getName() for status in self._matches(pattern)]

    def count(self, pattern: str) -> int:
        """Count the entries in this folder that match a glob pattern."""
        return len(self._matches(pattern)) if self.exists() else 0

    def walk(self) -> Iterator[tuple[str, int]]:
        """Recursively yield each file's relative path and size, listing one folder at a time."""
        folders = [(self._path, "")]
        while folders:
            folder, prefix = folders.pop()
            for status in self._fs.listStatus(folder):
                path = status.getPath()
                if status.isDirectory():
                    folders.append((path, f"{prefix}{path.getName()}/"))
                else:
                    yield prefix + path.getName(), status.getLen()

    def create_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode("utf-8"))

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically, raising ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def _matches(self, pattern: str):
        name_filter = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return self._fs.listStatus(self._path, name_filter)


class ManagedFolder(FileSystemPath):
    """A folder with a unique random name. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self.create_folder()
        self._fs.deleteOnExit(self._path)


def require_replaceable(spark: SparkSession, path: str, output_pattern: str) -> None:
    """Raise ``FileExistsError`` if ``path`` has non-hidden entries not matching ``output_pattern``.

    Spark's overwrite mode would delete them, so this prevents data loss from a mistyped path.
    """
    folder = FileSystemPath(spark, path)
    if folder.count("[^_.]*") > folder.count(output_pattern):
        raise FileExistsError(
            f"{path} holds files that this job doesn't write; not replacing it"
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def safe_folder_name(name: str) -> str:
    """Encode a name taken from the data as a single, non-hidden path component.

    Outputs are overwritten per folder, so a name must never resolve to the parent folder.
    """
    if not name:
        raise ValueError("An output folder needs a name")
    encoded = quote(name, safe="")
    return f"%{ord(encoded[0]):02X}{encoded[1:]}" if encoded[0] in "._" else encoded
