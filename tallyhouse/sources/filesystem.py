"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match ``pattern``."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_empty_files(spark: SparkSession, pattern: str) -> list[tuple[str, datetime]]:
    """Return the path and modification time of each zero-byte file matching ``pattern`` or in a matching directory.

    Spark's readers silently skip these files. Hidden files and marker files are excluded.
    """
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = [
        entry
        for match in fs.globStatus(hadoop_path)
        for entry in fs.listStatus(match.getPath())
    ]
    return [
        (
            status.getPath().toString(),
            datetime.fromtimestamp(status.getModificationTime() / 1000, timezone.utc),
        )
        for status in statuses
        if status.getLen() == 0
        and status.isFile()
        and not status.getPath().getName().startswith(("_", "."))
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def require_source(spark: SparkSession, pattern: str) -> None:
    """Raise ``FileNotFoundError`` if no path matches ``pattern``."""
    fs, hadoop_path = _resolve(spark, pattern)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"source not found: {pattern}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Raises if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Raises if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory within one file system. Raises if ``target`` already exists."""
    fs, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary path under ``parent``, and delete only that directory on exit."""
    path = f"{parent.rstrip('/')}/staged-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve(spark, path)
        fs.delete(hadoop_path, True)
