"""Versioned storage for replacing a dataset atomically.

Spark's overwrite mode deletes before it writes, so a job that fails in between loses both the old
and the new data. Here, every write goes to a new numbered directory and is committed by writing a
manifest. The current version is the highest-numbered directory that has a manifest.
"""

import json
import re
from collections.abc import Collection
from typing import Any

from pyspark.sql import SparkSession

MANIFEST = "_manifest.json"
_VERSION_NAME_PATTERN = re.compile(r"v\d{8}")


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for a location on any storage that Spark supports."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at a location."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, which must not already exist."""
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, path = resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def describe_files(spark: SparkSession, location: str) -> list[list[Any]]:
    """Return the path, mtime, size and file count of each glob match, to detect input changes."""
    fs, path = resolve_hadoop_path(spark, location)
    file_stats = []
    for status in fs.globStatus(path) or []:
        summary = fs.getContentSummary(status.getPath())
        matched_path = status.getPath().toString()
        mtime = status.getModificationTime()
        file_stats.append(
            [matched_path, mtime, summary.getLength(), summary.getFileCount()]
        )
    return file_stats


class VersionStore:
    """The numbered version directories of one dataset. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files, self._root = resolve_hadoop_path(spark, folder)
        self._written: set[str] = set()

    def path(self, version: str) -> str:
        """Return the directory of a version."""
        return f"{self._folder}/{version}"

    def next(self) -> str:
        """Return the next version name not used by any write, committed or not."""
        latest = max((int(name[1:]) for name in self._names()), default=0)
        return f"v{latest + 1:08d}"

    def current(self) -> dict[str, Any] | None:
        """Return the manifest of the latest committed version, if any."""
        return next(
            filter(None, map(self.manifest, sorted(self._names(), reverse=True))), None
        )

    def manifest(self, version: str) -> dict[str, Any] | None:
        """Return the manifest of a version, or None if it has not been committed."""
        text = read_text(self._spark, f"{self.path(version)}/{MANIFEST}")
        return None if text is None else json.loads(text)

    def commit(self, version: str, manifest: dict[str, Any]) -> None:
        """Commit a fully written version, making it the current one."""
        manifest_path = f"{self.path(version)}/{MANIFEST}"
        temp_path = f"{manifest_path}.draft"
        write_text(self._spark, temp_path, json.dumps({**manifest, "version": version}))
        if not self._files.rename(
            self._path_of(temp_path), self._path_of(manifest_path)
        ):
            raise OSError(f"Could not commit {self.path(version)}")
        self._written.add(version)

    def discard_own(self, keep: Collection[str]) -> None:
        """Delete the versions this instance wrote, except ``keep``. Others are never deleted."""
        for version in self._written.difference(keep):
            self._files.delete(self._path_of(self.path(version)), True)
            self._written.remove(version)

    def _path_of(self, location: str) -> Any:
        return self._root.suffix(location.removeprefix(self._folder))

    def _names(self) -> list[str]:
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return [name for name in names if _VERSION_NAME_PATTERN.fullmatch(name)]
