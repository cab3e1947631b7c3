"""Basic file system operations, using the same Hadoop client that Spark reads with."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._store = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._store.makeQualified(hadoop_path)

    def __str__(self) -> str:
        """Return the absolute, normalised path, including its scheme."""
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._store.isFile(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._store.isDirectory(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._store.globStatus(self._path) or []
        ]

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        return (
            [
                status.getPath().getName()
                for status in self._store.listStatus(self._path)
            ]
            if self.exists()
            else []
        )

    def data_files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield each file's relative path and size, skipping entries that Spark treats as hidden."""
        pending_dirs = [("", self._path)] if self.exists() else []
        while pending_dirs:
            prefix, directory = pending_dirs.pop()
            entries = self._store.listStatus(directory)
            for status in map(entries.__getitem__, range(len(entries))):
                path = status.getPath()
                name = path.getName()
                if name.startswith((".", "_")):
                    continue
                if status.isDirectory():
                    pending_dirs.append((f"{prefix}{name}/", path))
                else:
                    yield prefix + name, status.getLen()

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._store.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._store.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}")
        stream = self._store.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._store.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was written by another job")

    def remove(self) -> None:
        """Recursively delete this path. Callers must only delete paths they created in the current run."""
        self._store.delete(self._path, True)
