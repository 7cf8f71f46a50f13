"""Listing, renaming and small text file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Storage:
    """A wrapper around the Hadoop FileSystem API that uses the session's configuration."""

    def __init__(self, spark: SparkSession):
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._hadoop_path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with scheme, so it resolves the same on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def is_file(self, path: str) -> bool:
        """Return whether `path` exists and is a file."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if `path` does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path)

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, excluding those Spark treats as hidden."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        if not fs.rename(self._hadoop_path(source), hadoop_path):
            raise OSError(f"Could not rename {source} to {target}.")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file at `path`, which must not exist."""
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(staging_path, path)


class OwnedPaths(Storage):
    """Storage that tracks ownership of newly created paths and can delete only those."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        self._owned: set[str] = set()

    def claim(self, path: str) -> str:
        """Take ownership of a path that the caller is about to create."""
        if self.exists(path):
            raise FileExistsError(path)
        self._owned.add(path)
        return path

    @contextmanager
    def claiming_new(self, folder: str) -> Iterator[None]:
        """Take ownership of entries added to `folder` inside the block. Assumes a single writer."""
        existing_names = set(self.names_in(folder))
        yield
        self._owned |= {
            f"{folder}/{name}" for name in set(self.names_in(folder)) - existing_names
        }

    def remove_owned(self, keep: set[str]) -> None:
        """Recursively delete all owned paths except those in `keep`."""
        for path in self._owned - keep:
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)
        self._owned &= keep
