"""Small-file operations on any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


def child(folder: str, *names: str) -> str:
    """Join the path segments ``names`` onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a file."""
    fs, path = _resolve(spark, location)
    return fs.isFile(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _resolve(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def find_first_data_file(spark: SparkSession, location: str) -> str | None:
    """Return the first file name in a recursive listing, skipping hidden and marker files."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        return None
    files = fs.listFiles(path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return None


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, path = _resolve(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small UTF-8 file via a rename, so readers never see a partial write."""
    temp_location = f"{location}.draft"
    write_text(spark, temp_location, text)
    fs, path = _resolve(spark, location)
    if not fs.rename(_resolve(spark, temp_location)[1], path):
        raise OSError(f"could not commit {location}")


class FolderTracker:
    """Track the folders created by this run, so cleanup deletes only those."""

    def __init__(self) -> None:
        self._locations: set[str] = set()

    def claim(self, spark: SparkSession, location: str) -> None:
        """Track a folder that is about to be written, unless the path already exists."""
        if not exists(spark, location):
            self._locations.add(location)

    def remove(self, spark: SparkSession, location: str) -> None:
        """Delete the folder only if it is tracked."""
        if location in self._locations:
            fs, path = _resolve(spark, location)
            fs.delete(path, True)
            self._locations.discard(location)

    def remove_all(self, spark: SparkSession) -> None:
        """Delete all tracked folders."""
        for location in sorted(self._locations):
            self.remove(spark, location)


def _resolve(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
