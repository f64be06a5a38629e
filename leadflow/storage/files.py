"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


def join_path(base_path: str, *segments: str) -> str:
    """Join path segments onto `base_path`, which may be a URI."""
    if not base_path:
        raise ValueError("a folder is required")
    return "/".join([str(base_path).rstrip("/"), *segments])


class StorageUsage(NamedTuple):
    """File count and total size in bytes."""

    files: int
    bytes: int


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses a Spark session's configuration."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop
        self._conf = spark._jsc.hadoopConfiguration()

    def qualified(self, location: str) -> str:
        """Return the fully qualified URI of `location`, for comparing paths."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        fs, path = self._resolve(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(path) or ()
        )

    def is_file(self, location: str) -> bool:
        """Return whether `location` exists and is a file."""
        fs, path = self._resolve(location)
        return fs.isFile(path)

    def usage(self, location: str) -> StorageUsage:
        """Return the storage usage of a file or directory tree."""
        fs, path = self._resolve(location)
        summary = fs.getContentSummary(path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def touch(self, location: str) -> None:
        """Create an empty file."""
        fs, path = self._resolve(location)
        fs.create(path, True).close()

    def concatenate(self, parts: Iterable[str], destination: str) -> None:
        """Stream the bytes of `parts`, in order, into one new file."""
        fs, path = self._resolve(destination)
        with closing(fs.create(path, False)) as target:
            for part in parts:
                part_fs, part_path = self._resolve(part)
                with closing(part_fs.open(part_path)) as source:
                    self._hadoop.io.IOUtils.copyBytes(source, target, self._conf, False)

    def publish(self, staging_path: str, destination: str) -> None:
        """Rename a staged file to `destination`, overwriting any existing file."""
        rename = self._hadoop.fs.Options.Rename
        options = self._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        fs, path = self._resolve(destination)
        context = self._hadoop.fs.FileContext.getFileContext(fs.getUri(), self._conf)
        context.rename(self._resolve(staging_path)[1], path, options)

    def discard(self, location: str) -> None:
        """Recursively delete a path. Use only on paths the caller created in this run."""
        fs, path = self._resolve(location)
        fs.delete(path, True)

    def discard_at_exit(self, location: str) -> None:
        """Like `discard`, but defer the deletion until the application exits."""
        fs, path = self._resolve(location)
        fs.deleteOnExit(path)

    def _resolve(self, location: str):
        path = self._hadoop.fs.Path(str(location))
        return path.getFileSystem(self._conf), path
