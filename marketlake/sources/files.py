"""Directory operations on any file system that Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path or URI, resolved with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{child}")

    @cached_property
    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, identical for all paths that refer to the same location."""
        return self._files.makeQualified(self._path).toString()

    def is_within(self, directory: Location) -> bool:
        """Return whether this path is ``directory`` or one of its descendants."""
        return f"{self.uri}/".startswith(f"{directory.uri}/")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the sorted names of non-hidden direct children. Empty if this is not a directory."""
        if not self.is_folder():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def make_folder(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self.path}")

    def move_to(self, target: Location) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a small file to the directory, so readers never see partial content."""
        temp_file = self / f".{name}.draft"
        stream = self._files.create(temp_file._path)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def _new_folder(self) -> Location:
        temp_dir = self / f"marketlake-{uuid4().hex}"
        temp_dir.make_folder()
        return temp_dir

    def new_folder_until_exit(self) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._new_folder()
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def new_folder_for_block(self) -> Iterator[Location]:
        """Create a uniquely named subdirectory that is deleted when the ``with`` block exits."""
        temp_dir = self._new_folder()
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._path, True)
