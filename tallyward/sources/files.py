"""File system helpers and marker-based directory commits for any file system Spark supports.

Nothing here overwrites or deletes. Each attempt writes to its own numbered directory and becomes
visible through a commit marker written last, so an interruption never affects committed data.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallyward.sources.tables import escape_glob

_COMMIT_MARKER = "_COMPLETE"


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class DirEntry(NamedTuple):
    """A file or directory. ``path`` matches what Spark reports, and ``uri`` is percent-encoded."""

    path: str
    uri: str
    is_file: bool
    length: int
    modified_ms: int


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None for a non-local file system such as HDFS."""
    scheme, _, local_path = qualify_path(spark, path).partition(":")
    return local_path if scheme == "file" else None


def list_dir(spark: SparkSession, directory: str) -> list[DirEntry]:
    """List a directory non-recursively, including the hidden entries that Spark skips."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no folder {directory}")
    return [
        DirEntry(
            path.toString(),
            path.toUri().toASCIIString(),
            s.isFile(),
            s.getLen(),
            modified_ms,
        )
        for s in fs.listStatus(hadoop_path)
        for path, modified_ms in [(s.getPath(), s.getModificationTime())]
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new UTF-8 file, creating parent directories as needed."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def new_attempt_path(parent: str, version: int, kind: str) -> str:
    """Return a unique directory path for an attempt: ``<parent>/<version>-<kind>-<random>``."""
    return f"{parent}/{version:06d}-{kind}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Write the commit marker that makes an attempt's directory visible to readers."""
    write_text(spark, f"{directory}/{_COMMIT_MARKER}", "")


def list_committed_folders(
    spark: SparkSession, parent: str
) -> list[tuple[int, str, str]]:
    """Return the committed directories in ``parent`` as sorted ``(version, kind, path)`` tuples."""
    fs, pattern = _locate(spark, f"{escape_glob(parent)}/[0-9]*-*-*/{_COMMIT_MARKER}")
    commits = []
    for marker in fs.globStatus(pattern) or ():
        name = marker.getPath().getParent().getName()
        version, kind, _ = name.split("-")
        commits.append((int(version), kind, f"{parent}/{name}"))
    return sorted(commits)
