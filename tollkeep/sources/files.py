"""I/O for small metadata files on any file system accessible to Spark, using the session's credentials."""

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import SparkSession


def to_json_lines(rows: Iterable[Mapping]) -> str:
    """Serialize rows as JSON Lines, which Spark can read as a table."""
    return "".join(json.dumps(row, default=datetime.isoformat) + "\n" for row in rows)


class HadoopPath:
    """A file or directory identified by a Hadoop URI. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(self.path)
        self._file_system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._path).toString()

    def create(self) -> str:
        """Create this directory if it does not exist, and return its :meth:`uri`."""
        self._file_system.mkdirs(self._path)
        return self.uri()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._file_system.makeQualified(self._path).depth()

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether this directory contains an entry called ``name``."""
        return self._file_system.exists(self._make_path(self.child(name)))

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file from this directory."""
        stream = self._file_system.open(self._make_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file using :meth:`create_bytes`."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file in this directory, failing if it already exists."""
        temp_path = self._make_path(self.child(f".{name}.{uuid.uuid4().hex}"))
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(
            temp_path, self._make_path(self.child(name))
        ):
            raise FileExistsError(f"Another writer has created {self.child(name)}")


class UniqueDirectory(HadoopPath):
    """A directory under ``parent`` with a newly generated name. This library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = prefix + uuid.uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._path, True)


class ScratchDirectory(UniqueDirectory):
    """A temporary directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "scratch-")
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        super().remove()
        self._file_system.cancelDeleteOnExit(self._path)


class CommitLog:
    """An append-only log of small, immutable files numbered from 0. Adding a file commits a write.

    Only one writer at a time is supported. A write fails if its version already exists.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopPath(spark, path)
        self._known_length = 0
        self._newest: tuple[int, str] = (-1, "")

    def __len__(self) -> int:
        """Count the commits. Versions are contiguous, so an exponential search avoids listing a large directory."""
        stride = 1
        while stride:
            if self._folder.has(self._name(self._known_length + stride - 1)):
                self._known_length += stride
                stride *= 2
            else:
                stride //= 2
        return self._known_length

    def path(self, version: int) -> str:
        """Return the path of a commit file."""
        return self._folder.child(self._name(version))

    def read(self, version: int) -> str:
        """Read a commit. The latest commit is cached because it is read most often."""
        if version > self._newest[0]:
            self._newest = (version, self._folder.read_text(self._name(version)))
        return (
            self._newest[1]
            if version == self._newest[0]
            else self._folder.read_text(self._name(version))
        )

    def write(self, version: int, text: str) -> None:
        """Append a commit. ``version`` must equal the length of the log when the writer started."""
        self._folder.create_text(self._name(version), text)
        self._newest = (version, text)

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"
