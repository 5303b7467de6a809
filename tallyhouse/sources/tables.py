"""Tables with a declared schema, constraints and atomic writes.

A write stages the rows in a new directory, validates the constraints against the staged files, and only then commits
them. The rows are computed once, and a constraint violation or a crash leaves the table unchanged.
"""

import posixpath
from collections import Counter
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    expr,
    isnull,
    lit,
    substring_index,
)

from tallyhouse.errors import ConstraintError
from tallyhouse.operators import joins
from tallyhouse.operators.constraints import (
    TableSpec,
    apply_defaults,
    enforce_constraints,
    find_orphans,
)
from tallyhouse.operators.dedup import deduplicate_by_key
from tallyhouse.scratch import create_small_df
from tallyhouse.sources import filesystem
from tallyhouse.sources.csv_files import read_written_csv, write_csv
from tallyhouse.sources.key_buckets import KeyBuckets
from tallyhouse.sources.versions import (
    FULL,
    OVER,
    PART,
    VersionedFolder,
    VersionedWrite,
)


class Table:
    """A Parquet table. Writes return the written rows, read back from storage.

    ``initial_rows`` seeds the table. Those rows are read in place, and their source is never modified.

    Checking key uniqueness requires a shuffle. A caller that has just grouped its rows by the key may pass
    ``check_key=False``; every other constraint is still checked.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        initial_rows: DataFrame | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = VersionedFolder(spark, path)
        self._initial_rows = initial_rows

    def exists(self) -> bool:
        """Return whether the table has initial rows or a committed write."""
        return self._initial_rows is not None or self.folder.version() > 0

    def create_if_absent(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            with self.folder.writing() as path:
                self._save(self._load([]), path)

    def read(self) -> DataFrame:
        """Read the current rows. Raises ``FileNotFoundError`` if the table does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"table not found: {self.folder.path}")
        return self.read_or_empty()

    def read_or_empty(self, without: str = "") -> DataFrame:
        """Read the current rows, if any. A retried step passes its label as ``without`` to exclude its own write."""
        return self._content(self._writes(without))

    def read_labelled(self, labels: Collection[str]) -> DataFrame:
        """Read the rows written under any of the ``labels``."""
        return self._load(
            [write.path for write in self.folder.current() if write.label in labels]
        )

    def added_since(self, version: int) -> DataFrame | None:
        """Return the rows appended after ``version``, or None if there has been an overwrite since."""
        newer_writes = [
            write for write in self.folder.current() if write.version > version
        ]
        return (
            self._load([write.path for write in newer_writes])
            if all(write.extent == PART for write in newer_writes)
            else None
        )

    def keys_for(
        self,
        batch: DataFrame,
        key_cols: Sequence[str],
        without: str = "",
        wanted: joins.KeyBloomFilter | None = None,
    ) -> DataFrame:
        """Return a superset of the stored keys that occur in ``batch``, without shuffling the stored keys.

        Broadcasts a Bloom filter of the batch's keys. A batch too large for that is shuffled and joined to the bucketed
        key index. The index cannot exclude a write, so retrying a large batch that was already written returns the
        keys of all other writes. Pass a prebuilt filter as ``wanted`` to reuse it across tables.
        """
        writes = self._writes(without)
        stored_keys = self._content(writes).select(*key_cols)
        if stored_keys.isEmpty():
            return stored_keys
        wanted = wanted or joins.KeyBloomFilter(
            batch.select(
                *[col(name).cast(self.spec.columns[name]) for name in key_cols]
            )
        )
        if wanted.fits:
            return wanted.passing(stored_keys)
        if writes != self.folder.current():
            return stored_keys
        self._update_buckets(key_cols)
        return self._buckets(key_cols).matching(
            batch, ", ".join(f"{name} {self.spec.columns[name]}" for name in key_cols)
        )

    def replace(
        self,
        df: DataFrame,
        label: str = "",
        check_key: bool = True,
        parents: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df``. If ``parents`` is given, every key must exist in it."""
        return self._write(df, FULL, label, check_key, parents)

    def append(
        self, df: DataFrame, label: str = "", check_key: bool = True
    ) -> DataFrame:
        """Add ``rows``, refusing them all if a key is stored already.

        Appending under a ``label`` again replaces what it added before, which makes a retried step harmless.
        """
        if check_key and self.spec.key:
            stored_keys = self.keys_for(df, self.spec.key, without=label)
            if conflict_count := df.join(
                stored_keys, list(self.spec.key), "left_semi"
            ).count():
                raise ConstraintError(
                    self.spec.name, {"key is stored already": conflict_count}
                )
        return self._write(df, PART, label, check_key)

    def append_counting(self, df: DataFrame, count_by: str, label: str = "") -> Counter:
        """Append rows whose keys are known to be new. Returns counts per ``count_by`` value, computed in validation."""
        with self.folder.writing(PART, label) as path:
            self._save(apply_defaults(df, self.spec), path)
            return enforce_constraints(
                self._load([path]), self.spec, check_key=False, count_by=count_by
            )

    def insert_new(self, df: DataFrame) -> DataFrame:
        """Like :meth:`append`, but skip rows whose key already exists, leaving the stored rows unchanged."""
        return self._write(
            find_orphans(df, self.keys_for(df, self.spec.key), self.spec.key),
            PART,
            "",
            check_key=True,
        )

    def compact(self) -> None:
        """Compact the table into one write to keep reads fast. Call only after its writer has stopped cleanly."""
        self.replace(self.read(), check_key=False)

    def _buckets(self, key_cols: Sequence[str]) -> KeyBuckets:
        return KeyBuckets(
            self.spark, f"{self.folder.path}_by_{'_'.join(key_cols)}", key_cols
        )

    def _update_buckets(self, key_cols: Sequence[str]) -> None:
        key_index = self._buckets(key_cols)
        indexed_version = key_index.covered_version()
        table_version = self.folder.version()
        if indexed_version != table_version:
            added_df = (
                None if indexed_version is None else self.added_since(indexed_version)
            )
            key_index.add(
                (self.read() if added_df is None else added_df).select(*key_cols),
                table_version,
                afresh=added_df is None,
            )

    def _writes(self, without: str) -> list[VersionedWrite]:
        return [
            write
            for write in self.folder.current()
            if not without or write.label != without
        ]

    def _content(self, writes: list[VersionedWrite]) -> DataFrame:
        return self._after_initial_rows(
            self._load([write.path for write in writes]), writes, lit(True)
        )

    def _after_initial_rows(
        self, df: DataFrame, writes: list[VersionedWrite], is_retained: Column
    ) -> DataFrame:
        if self._initial_rows is None or (writes and writes[0].extent == FULL):
            return df
        return (
            apply_defaults(self._initial_rows, self.spec)
            .filter(is_retained)
            .unionByName(df)
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        label: str,
        check_key: bool,
        parents: DataFrame | None = None,
    ) -> DataFrame:
        with self.folder.writing(mode, label) as path:
            self._save(apply_defaults(df, self.spec), path)
            if self.spec.has_constraints:
                enforce_constraints(self._load([path]), self.spec, check_key, parents)
        return self._load([f"{self.folder.path}/{posixpath.basename(path)}"])

    def _load(self, paths: list[str]) -> DataFrame:
        return (
            self._scan(paths)
            if paths
            else create_small_df(self.spark, [], self.spec.schema)
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.spec.schema).parquet(*paths)

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)


class CsvTable(Table):
    """A table stored as CSV with a header, for data that is inspected manually."""

    def _scan(self, paths: list[str]) -> DataFrame:
        return read_written_csv(self.spark, paths, self.spec.schema)

    def _save(self, df: DataFrame, path: str) -> None:
        write_csv(df, path)


class PartitionedTable(Table):
    """A date-partitioned table, so that an update rewrites only the affected partitions."""

    @property
    def partition(self) -> Column:
        """The expression for a row's partition date."""
        return expr(self.spec.partition.date)

    def replace_partitions(self, df: DataFrame, check_key: bool = True) -> DataFrame:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        written_df = self._write(df, OVER, "", check_key)
        writes = self.folder.current()
        overwrite_versions = self._replacements(writes)
        for write in writes:
            for date, partition_path in self._folders(write).items():
                if write.version < overwrite_versions.get(date, 0):
                    self.folder.set_aside(partition_path)
        return written_df

    def revise_partitions(
        self, df: DataFrame, is_new: Column, check_key: bool = True
    ) -> DataFrame:
        """Like :meth:`replace_partitions`, but ``df`` must not drop any stored key. ``is_new`` marks inserted rows.

        Only the new keys are added to the key index, if one exists. A crash between the two writes forces a rebuild.
        """
        key_index = self._buckets(self.spec.key)
        if key_index.covered_version() is None:
            return self.replace_partitions(df, check_key)
        self._update_buckets(self.spec.key)
        written_df = self.replace_partitions(df, check_key)
        key_index.add(
            written_df.filter(is_new).select(*self.spec.key),
            self.folder.version(),
            afresh=False,
        )
        return written_df

    def partitions(self) -> set[str]:
        """Return the partition dates as strings."""
        return {
            date for write in self.folder.current() for date in self._folders(write)
        }

    def _folders(self, write: VersionedWrite) -> dict[str, str]:
        partition_paths = filesystem.glob(
            self.spark, f"{write.path}/{self.spec.partition.name}=*"
        )
        return {
            partition_path.rpartition("=")[2]: partition_path
            for partition_path in partition_paths
        }

    def _replacements(self, writes: list[VersionedWrite]) -> dict[str, int]:
        """Map partitions to the version that last overwrote them. Skips labelled writes, which overwrite by label."""
        overwrites = [
            write for write in writes if write.extent == OVER and not write.label
        ]
        return {
            date: write.version for write in overwrites for date in self._folders(write)
        }

    def _content(self, writes: list[VersionedWrite]) -> DataFrame:
        """Read the table, excluding overwritten partitions in the initial rows and any left behind by a crash."""
        overwrite_versions = self._replacements(writes)
        if not overwrite_versions:
            return super()._content(writes)
        version_map = create_map(
            *[lit(value) for entry in overwrite_versions.items() for value in entry]
        )
        min_version = coalesce(
            version_map[col(self.spec.partition.name).cast("string")], lit(0)
        )
        is_current = substring_index("write", ".", 1).cast("int") >= min_version
        df = (
            self._scan_with_folders([write.path for write in writes])
            .filter(is_current)
            .select(*self.spec.columns)
        )
        return self._after_initial_rows(
            df, writes, isnull(version_map[self.partition.cast("string")])
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._scan_with_folders(paths).select(*self.spec.columns)

    def _scan_with_folders(self, paths: list[str]) -> DataFrame:
        schema = self.spec.with_columns(
            write="string", **{self.spec.partition.name: "date"}
        ).schema
        return (
            self.spark.read.schema(schema)
            .option("basePath", posixpath.dirname(paths[0]))
            .parquet(*paths)
        )

    def _save(self, df: DataFrame, path: str) -> None:
        partition_col = self.spec.partition.name
        df.withColumn(partition_col, self.partition).write.partitionBy(
            partition_col
        ).parquet(path)


class ChangeLog:
    """A merge-on-read table: upserts append only the changed rows, and reads return the latest row per key."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spec = spec
        self._log = Table(
            spark, path, TableSpec(spec.name, {**spec.columns, "revision": "bigint"})
        )
        self.folder = self._log.folder

    def exists(self) -> bool:
        """Return whether the log has a committed write."""
        return self._log.exists()

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert ``df``, which must have unique keys. ``label`` works as in :meth:`Table.append`."""
        self._log.append(
            df.withColumn("revision", lit(self.folder.version() + 1)), label
        )

    def read(
        self,
        without: str = "",
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the latest row per key. ``key_filter`` may drop keys, with all their revisions, before the shuffle."""
        log_df = self._log.read_or_empty(without)
        filtered_df = key_filter(log_df) if key_filter else log_df
        return deduplicate_by_key(
            filtered_df, self.spec.key, desc("revision"), source=log_df
        ).drop("revision")

    def keys_for(self, batch: DataFrame, without: str = "") -> DataFrame:
        """Like :meth:`Table.keys_for`, but each key appears once per revision."""
        return self._log.keys_for(batch, self.spec.key, without)

    def compact(self) -> None:
        """Compact the log to one row per key to keep reads fast. Call only after its writer has stopped cleanly."""
        self._log.replace(self.read().withColumn("revision", lit(0)))
