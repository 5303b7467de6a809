"""Feeds: transaction records that arrive as numbered deliveries, one per file."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    shiftright,
    when,
)

from tallyhouse.concurrency import run_in_parallel
from tallyhouse.domain import TRANSACTION_FIELDS
from tallyhouse.functions.text import null_if_missing
from tallyhouse.operators.constraints import TableSpec, find_orphans
from tallyhouse.operators.csv_records import parse_files
from tallyhouse.operators.ranking import add_running_totals
from tallyhouse.scratch import materialize, create_small_df
from tallyhouse.sources import csv_files, filesystem
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

FEED_COLUMNS = ("delivery_id", "ingest_seq", *TRANSACTION_FIELDS)

# Parse error codes: a malformed line, a header with unexpected columns, or a data line in a file with such a header.
MALFORMED = "malformed"
BAD_HEADER = "bad_header"
UNDER_BAD_HEADER = "under_bad_header"

DELIVERED_FILES = TableSpec(
    "delivered_files",
    {
        "delivery_id": "bigint",
        "path": "string",
        "file_uri": "string",
        "received_at": "timestamp",
        "bytes": "bigint",
    },
)
NAMED_FILES = TableSpec("named_files", {"delivery_id": "bigint", "file_name": "string"})

_ARCHIVE_SCHEMA = f"delivery_id bigint, ingest_seq bigint, {csv_files.build_string_schema(TRANSACTION_FIELDS)}"
# Each partition holds 2 ** _ARCHIVE_PARTITION_BITS consecutive delivery ids, so a load step scans few unrelated rows.
_ARCHIVE_PARTITION_BITS = 9


def in_deliveries(delivery_ids: Sequence[int]) -> Column:
    """Build a predicate matching ``delivery_ids``. One SQL ``IN`` list is far faster to build than a large ``isin``."""
    return (
        expr(f"delivery_id IN ({', '.join(map(str, delivery_ids))})")
        if delivery_ids
        else lit(False)
    )


class Feed(Protocol):
    """Source interface for the load job. Delivery ids are unique only among feeds with the same ``numbering``."""

    numbering: str

    def deliveries(self) -> DataFrame:
        """Return the distinct ``delivery_id`` values. Lower ids are loaded first."""

    def file_names(self, delivery_ids: Sequence[int]) -> dict[int, str]:
        """Map the given delivery ids to file names, omitting deliveries that have none."""

    def read(self, delivery_ids: Sequence[int]) -> DataFrame:
        """Read the given deliveries as :data:`FEED_COLUMNS`. ``ingest_seq`` orders the lines within a delivery.

        Two extra columns are null unless a line fails to parse: ``damage`` (the error code) and ``line_text``.
        """


@dataclass(frozen=True)
class TableFeed:
    """Feed of records that already have ``delivery_id`` and ``ingest_seq``. ``listed`` can add empty deliveries."""

    records: DataFrame
    listed: DataFrame | None = None
    numbering = "sender"

    def deliveries(self) -> DataFrame:
        ids = self.records.select("delivery_id")
        return (
            ids if self.listed is None else ids.union(self.listed.select("delivery_id"))
        ).distinct()

    def file_names(self, delivery_ids: Sequence[int]) -> dict[int, str]:
        return {}

    def read(self, delivery_ids: Sequence[int]) -> DataFrame:
        records = self.records.filter(in_deliveries(delivery_ids))
        return records.selectExpr(
            *FEED_COLUMNS, "string(NULL) AS damage", "string(NULL) AS line_text"
        )


def write_archive(records: DataFrame, path: str) -> None:
    """Archive a feed as partitioned CSV. Rows keep ``delivery_id`` and ``ingest_seq``, so a delivery can span files."""
    archive_df = records.select(
        *FEED_COLUMNS, shiftright("delivery_id", _ARCHIVE_PARTITION_BITS).alias("shelf")
    )
    run_in_parallel(
        records.sparkSession,
        lambda: csv_files.write_csv(archive_df, f"{path}/records", ["shelf"]),
        lambda: csv_files.write_csv(
            records.select("delivery_id").distinct(), f"{path}/deliveries"
        ),
    )


class ArchiveFeed:
    """Feed backed by the output of :func:`write_archive`. Raises if the archive is missing or empty."""

    numbering = TableFeed.numbering

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        csv_files.require_csv_records(spark, f"{path}/deliveries", "delivery_id bigint")

    def deliveries(self) -> DataFrame:
        return csv_files.read_written_csv(
            self._spark, f"{self._path}/deliveries", "delivery_id bigint"
        )

    def file_names(self, delivery_ids: Sequence[int]) -> dict[int, str]:
        return {}

    def read(self, delivery_ids: Sequence[int]) -> DataFrame:
        partition_paths = sorted(
            {
                f"{self._path}/records/shelf={delivery_id >> _ARCHIVE_PARTITION_BITS}"
                for delivery_id in delivery_ids
            }
        )
        return TableFeed(
            csv_files.read_written_csv(self._spark, partition_paths, _ARCHIVE_SCHEMA)
        ).read(delivery_ids)


class FileFeed:
    """Feed backed by a CSV file, directory or glob pattern, with one delivery per file.

    Files are registered in the warehouse, and new ones are assigned ids by modification time and name, so ids
    are stable. A file that is resent under the same name is a new delivery.
    """

    numbering = "arrival"

    def __init__(self, source: str, warehouse: Warehouse, multiline: bool = True):
        self._spark = warehouse.spark
        self._source = source
        self._multiline = multiline
        self._register = warehouse.table(DELIVERED_FILES)
        csv_files.require_csv_records(
            self._spark, source, csv_files.build_string_schema(TRANSACTION_FIELDS)
        )

    def deliveries(self) -> DataFrame:
        source_files = (
            self._spark.read.format("binaryFile")
            .load(self._source)
            .selectExpr(
                "path",
                "_metadata.file_path AS file_uri",
                "modificationTime AS received_at",
                "length AS bytes",
            )
        )
        empty_files = [
            (path, path, mtime, 0)
            for path, mtime in filesystem.list_empty_files(self._spark, self._source)
        ]
        source_files = source_files.union(
            create_small_df(self._spark, empty_files, source_files.schema.toDDL())
        )
        return _register_files(source_files, self._register, ["received_at", "path"])

    def file_names(self, delivery_ids: Sequence[int]) -> dict[int, str]:
        return _lookup_by_delivery_id(self._register, "path", delivery_ids)

    def read(self, delivery_ids: Sequence[int]) -> DataFrame:
        lines = csv_files.read_lines(
            self._spark,
            *map(filesystem.escape_glob, self.file_names(delivery_ids).values()),
        )
        return _parse_feed_lines(
            lines,
            _lookup_by_delivery_id(self._register, "file_uri", delivery_ids),
            self._multiline,
        )


class LineFeed:
    """Feed backed by raw CSV lines (``file_name``, ``line_seq``, ``line_text``), with one record per line.

    Each file name maps permanently to one delivery. New files are assigned ids in name order.
    """

    numbering = "name"

    def __init__(self, lines: DataFrame, warehouse: Warehouse):
        self._lines = lines
        self._register = warehouse.table(NAMED_FILES)

    def deliveries(self) -> DataFrame:
        return _register_files(
            materialize(self._lines.select("file_name").distinct()),
            self._register,
            ["file_name"],
        )

    def file_names(self, delivery_ids: Sequence[int]) -> dict[int, str]:
        return _lookup_by_delivery_id(self._register, "file_name", delivery_ids)

    def read(self, delivery_ids: Sequence[int]) -> DataFrame:
        return _parse_feed_lines(
            self._lines, self.file_names(delivery_ids), multiline=False
        )


def _register_files(
    source_files: DataFrame, registry: Table, order_by: Sequence[str]
) -> DataFrame:
    """Register new files with sequential ids in ``order_by`` order, and return the ids of all ``source_files``."""
    registered_files = registry.read_or_empty()
    new_files = find_orphans(source_files, registered_files, source_files.columns)
    if not new_files.isEmpty():
        numbered_files = add_running_totals(
            new_files, [asc(name) for name in order_by], {"place": lit(1)}
        )
        registry.append(
            numbered_files.withColumn(
                "delivery_id", col("place") + registered_files.count()
            )
        )
    return (
        registry.read_or_empty()
        .join(source_files, source_files.columns, "left_semi")
        .select("delivery_id")
    )


def _lookup_by_delivery_id(
    registry: Table, column: str, delivery_ids: Sequence[int]
) -> dict[int, str]:
    return dict(
        registry.read()
        .filter(in_deliveries(delivery_ids))
        .select("delivery_id", column)
        .collect()
    )


def _parse_feed_lines(
    lines: DataFrame, file_names: dict[int, str], multiline: bool
) -> DataFrame:
    """Parse the lines of the given files into the :meth:`Feed.read` schema. Missing-value tokens become null."""
    # Small enough to broadcast: one row per requested delivery.
    id_lookup = broadcast(
        create_small_df(
            lines.sparkSession,
            file_names.items(),
            "delivery_id bigint, file_name string",
        )
    )
    headers, records = parse_files(
        lines.join(id_lookup, "file_name", "left_semi"), TRANSACTION_FIELDS, multiline
    )
    parse_error = when(~col("fits"), UNDER_BAD_HEADER).when(
        isnotnull("malformed_text"), MALFORMED
    )
    data_lines = records.select(
        "file_name",
        col("line_seq").alias("ingest_seq"),
        *[null_if_missing(col(name)).alias(name) for name in TRANSACTION_FIELDS],
        parse_error.alias("damage"),
        col("malformed_text").alias("line_text"),
    )
    bad_headers = headers.filter("NOT fits").selectExpr(
        "file_name",
        "header_seq AS ingest_seq",
        f"'{BAD_HEADER}' AS damage",
        "array_join(names, ',') AS line_text",
    )
    all_lines = data_lines.unionByName(bad_headers, allowMissingColumns=True)
    return all_lines.join(id_lookup, "file_name").select(
        *FEED_COLUMNS, "damage", "line_text"
    )
