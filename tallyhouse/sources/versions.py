"""Versioned output directories that hold only current rows and never expose partial writes to readers.

Spark's ``overwrite`` deletes the old data before the new data exists, and a failed ``append`` can leave partial output
behind. Here every write is staged in the sibling directory ``_versions/<name>`` and moved in as a new subdirectory once
it is complete and validated. Superseded subdirectories are moved back out. Nothing is ever deleted, and files
written by other tools are left untouched. Concurrent writers to the same directory are not supported.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallyhouse.sources import filesystem

# Write modes: full overwrite, append, or partial overwrite (of the write with the same label, or of some partitions).
FULL, PART, OVER = "full", "part", "over"

_COMMIT_MARKER = "_PUBLISHED"
_WRITE_NAME_PATTERN = re.compile(
    r"write=(\d+)\.(full|part|over)\.([\w-]*)\.[0-9a-f]{8}"
)


class VersionedWrite(NamedTuple):
    """A single write, stored in a subdirectory named ``write=<version>.<extent>.<label>.<random>``."""

    version: int
    extent: str
    label: str
    path: str


class VersionedFolder:
    """A directory of versioned writes.

    A full write supersedes all earlier writes. Any other write supersedes only an earlier write with the same label.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._aside = posixpath.join(
            posixpath.dirname(self.path), "_versions", posixpath.basename(self.path)
        )

    def current(self) -> list[VersionedWrite]:
        """Return the committed writes in the current snapshot, oldest first."""
        active_writes: dict[str | int, VersionedWrite] = {}
        for write in self._writes(f"/{_COMMIT_MARKER}"):
            if write.extent == FULL:
                active_writes.clear()
            active_writes[write.label or write.version] = write
        return sorted(active_writes.values())

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max((write.version for write in self.current()), default=0)

    def latest_path(self) -> str:
        """Return the path of the latest committed write."""
        writes = self.current()
        if not writes:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return writes[-1].path

    def superseded(self) -> list[str]:
        """Return the paths of superseded, rejected and incomplete writes. The storage owner may delete them."""
        return filesystem.glob(self.spark, f"{self._aside}/write=*")

    @contextmanager
    def writing(self, mode: str = FULL, label: str = "") -> Iterator[str]:
        """Yield a staging path to write to, and commit it if the block exits without an error."""
        if label and not label.replace("-", "_").isidentifier():
            raise ValueError(
                f"a label is a word of letters, digits, dashes and underscores, not {label!r}"
            )
        prior_writes = self.current()
        if (
            mode == PART
            and label
            and any(write.label == label for write in prior_writes)
        ):
            mode = OVER
        dir_name = f"write={prior_writes[-1].version + 1 if prior_writes else 1:09d}.{mode}.{label}.{uuid.uuid4().hex[:8]}"
        yield f"{self._aside}/{dir_name}"
        try:
            # Directory renames are not atomic on object stores, so the marker file is what commits the write.
            filesystem.move(
                self.spark, f"{self._aside}/{dir_name}", f"{self.path}/{dir_name}"
            )
            filesystem.create_marker(
                self.spark, f"{self.path}/{dir_name}/{_COMMIT_MARKER}"
            )
        finally:
            for write in set(self._writes()) - set(self.current()):
                self.set_aside(write.path)

    def set_aside(self, path: str) -> None:
        """Move a write, or one of its partitions, out of the directory and into ``_versions/<name>``."""
        dir_name = path[path.rindex("/write=") + 1 :].replace("/", ".")
        filesystem.move(self.spark, path, f"{self._aside}/{dir_name}")

    def _writes(self, suffix: str = "") -> list[VersionedWrite]:
        paths = [
            path.removesuffix(suffix)
            for path in filesystem.glob(self.spark, f"{self.path}/write=*{suffix}")
        ]
        matches = {
            path: _WRITE_NAME_PATTERN.fullmatch(posixpath.basename(path))
            for path in paths
        }
        return [
            VersionedWrite(int(match[1]), match[2], match[3], path)
            for path, match in matches.items()
            if match
        ]
