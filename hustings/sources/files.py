"""File utilities for any Hadoop-compatible file system, using Spark's credentials."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new UTF-8 file; fails if ``path`` exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder; fails if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def replace(self, source: str, target: str) -> None:
        """Overwrite ``target`` by renaming ``source``, so readers never see a partial file."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(
            *(self._path(self.qualified(path)) for path in (source, target)), options
        )

    def remove(self, path: str) -> None:
        """Delete a file or folder recursively."""
        self._fs.delete(self._path(path), True)
