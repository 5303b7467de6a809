"""Bucketed index of a table's keys, for joining batches too large to broadcast without shuffling the stored keys.

The index is updated lazily when such a batch arrives, using the rows added since the previous update.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tallyhouse.sources import filesystem
from tallyhouse.sources.versions import FULL, PART, VersionedFolder


class KeyBuckets:
    """Key index bucketed by a hash of ``key``. Each write is labelled ``covers-<table version>-<buckets>``."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self._spark = spark
        self._folder = VersionedFolder(spark, filesystem.qualify_path(spark, path))
        self._hash = xxhash64(*key).alias("key_hash")

    def covered_version(self) -> int | None:
        """Return the latest fully indexed table version, or None before the first write."""
        return self._state()[0] if self._folder.current() else None

    def add(self, keys: DataFrame, version: int, afresh: bool) -> None:
        """Add ``keys`` to bring the index to ``version``. ``afresh`` rebuilds it, one bucket per shuffle partition."""
        num_buckets = (
            int(self._spark.conf.get("spark.sql.shuffle.partitions"))
            if afresh
            else self._state()[1]
        )
        writer = (
            keys.select("*", self._hash)
            .repartition(num_buckets, "key_hash")
            .write.bucketBy(num_buckets, "key_hash")
        )
        with self._folder.writing(
            FULL if afresh else PART, f"covers-{version}-{num_buckets}"
        ) as staging_path:
            with _temporary_table_name(self._spark) as table_name:
                writer.saveAsTable(table_name, "parquet", path=staging_path)

    def matching(self, batch: DataFrame, schema: str) -> DataFrame:
        """Return the stored keys, read with ``schema``, whose hash occurs in ``batch``. Only the batch is shuffled."""
        _, num_buckets = self._state()
        with _temporary_table_name(self._spark) as table_name:
            self._spark.sql(
                f"""CREATE TABLE {table_name} ({schema}, key_hash bigint) USING parquet OPTIONS (recursiveFileLookup true)
                    CLUSTERED BY (key_hash) INTO {num_buckets} BUCKETS LOCATION {{path}}""",
                path=self._folder.path,
            )
            stored_keys = self._spark.table(table_name)
        batch_hashes = (
            batch.select(self._hash).distinct().repartition(num_buckets, "key_hash")
        )
        return stored_keys.join(
            batch_hashes.hint("merge"), "key_hash", "left_semi"
        ).drop("key_hash")

    def _state(self) -> tuple[int, int]:
        _, version, num_buckets = self._folder.current()[-1].label.split("-")
        return int(version), int(num_buckets)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Bucketing requires a catalog entry. The table is external, so dropping it leaves its files in place.
    """
    table_name = f"key_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
