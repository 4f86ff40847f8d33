"""File operations that the DataFrame API does not provide. They work on any Hadoop file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

# Row groups cannot be split across tasks. By default a group would hold millions of these rows, causing a straggler.
PARQUET_OPTIONS = {"parquet.block.row.count.limit": "100000"}


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )

    def read_text(self, path: str) -> str:
        """Read an entire small file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, or raise ``FileExistsError`` if the path already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            self._system.delete(temp_path, False)
            raise FileExistsError(path)

    def temporary_folder(self, parent: str) -> TemporaryFolder:
        """Create a temporary folder under ``parent``."""
        return TemporaryFolder(self, parent)


class TemporaryFolder:
    """A randomly named folder that is deleted when ``discard`` is called or the application exits."""

    def __init__(self, fs: FileSystem, parent: str) -> None:
        self.path = f"{parent}/{uuid4().hex}"
        self._system, self._own = fs._system, fs._path(self.path)
        self._system.mkdirs(self._own)
        self._system.deleteOnExit(self._own)

    def discard(self) -> None:
        """Recursively delete this folder, which was created by the current run."""
        self._system.delete(self._own, True)
        self._system.cancelDeleteOnExit(self._own)
