"""CSV I/O for incoming deliveries and for job output consumed by users and downstream systems."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
    when,
)

from tallyhouse.domain import CUSTOMER_FIELDS, TRANSACTION_FIELDS
from tallyhouse.errors import MalformedFileError, EmptySourceError, SchemaDriftError
from tallyhouse.functions.text import null_if_missing
from tallyhouse.operators.csv_records import parse_files
from tallyhouse.scratch import materialize
from tallyhouse.sources import filesystem

# RFC 4180 with a header row. By default, Spark escapes quotes with a backslash, trims values on write, and treats a NUL
# character inside quotes as an escape.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a nullValue that never occurs in the data, an empty field is null but a quoted empty field stays an empty string.
_UNUSED_NULL_TOKEN = uuid.uuid4().hex

# Multiline CSV is not splittable, so cap the size of each file.
_ROWS_PER_FILE = 100_000

# ``monotonically_increasing_id`` stores the row number within each partition in this many low bits.
_ROW_NUMBER_BITS = 33
_MIN_SPLIT_BITS = 12


def build_string_schema(fields: Sequence[str]) -> str:
    """Build an all-string DDL schema, so that raw values are preserved until validation."""
    return ", ".join(f"{name} string" for name in fields)


def write_csv(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Write CSV with a header to the new directory ``path``, partitioned by ``folders``, preserving values exactly."""
    rows.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    ).partitionBy(*folders).csv(path)


def read_written_csv(
    spark: SparkSession, paths: str | list[str], schema: str
) -> DataFrame:
    """Read the output of :func:`write_csv`, preserving whitespace, line breaks, empty strings and nulls."""
    reader = spark.read.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        multiLine=True,
        enforceSchema=False,
        nullValue=_UNUSED_NULL_TOKEN,
    )
    return reader.csv(paths, schema, recursiveFileLookup=True)


def _position_in_file() -> Column:
    """Return a sequence number that orders the lines of each file (up to 4 TB), even across input splits.

    Only the order is deterministic. The values depend on how Spark splits the files, which varies with cluster size.
    """
    split_id = shiftright("_metadata.file_block_start", _MIN_SPLIT_BITS)
    return shiftleft(
        split_id, _ROW_NUMBER_BITS
    ) + monotonically_increasing_id().bitwiseAND(2**_ROW_NUMBER_BITS - 1)


def read_lines(spark: SparkSession, *sources: str) -> DataFrame:
    """Read text files as ``line_seq``, ``file_name`` and ``line_text``. Large files are read in parallel.

    The result is materialised so that ``line_seq`` is stable across actions.
    """
    for source in sources:
        filesystem.require_source(spark, source)
    lines = spark.read.text(list(sources), lineSep="\n").select(
        _position_in_file().alias("line_seq"),
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("line_text"),
    )
    return materialize(lines)


def _read_csv_strict(
    spark: SparkSession, sources: Sequence[str], fields: Sequence[str], multiline: bool
) -> DataFrame:
    """Read CSV records, raising if any header is invalid, any line is malformed or there are no records at all."""
    headers, records = parse_files(read_lines(spark, *sources), fields, multiline)
    if bad_header := headers.filter("NOT fits").orderBy("file_name").first():
        actual_columns = ", ".join(bad_header.names)
        raise SchemaDriftError(
            f"{bad_header.file_name} has the columns {actual_columns} instead of {', '.join(fields)}"
        )
    bad_line = when(
        isnotnull("malformed_text"), struct("file_name", "line_seq", "malformed_text")
    )
    total_count, bad_count, first_bad = records.select(
        count("*"), count(bad_line), F.min(bad_line)
    ).first()
    if bad_count:
        raise MalformedFileError(
            f"{bad_count} malformed lines, the first in {first_bad.file_name}: {first_bad.malformed_text!r}"
        )
    if not total_count:
        raise EmptySourceError(f"source holds no records: {', '.join(sources)}")
    return records


def read_transaction_files(
    spark: SparkSession, files: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Read transaction files as strings, adding ``file_uri`` and an ``ingest_seq`` that orders each file's lines.

    The order of the seven columns may vary by file. Missing-value tokens become null. ``multiline`` allows
    line breaks inside quotes. Raises on a header mismatch or a malformed line.
    """
    return _read_csv_strict(spark, files, TRANSACTION_FIELDS, multiline).select(
        col("file_name").alias("file_uri"),
        col("line_seq").alias("ingest_seq"),
        *[null_if_missing(col(name)).alias(name) for name in TRANSACTION_FIELDS],
    )


def require_csv_records(spark: SparkSession, source: str, schema: str) -> None:
    """Raise unless ``source`` exists and contains at least one data row."""
    filesystem.require_source(spark, source)
    if spark.read.options(**_CSV_OPTIONS).csv(source, schema).isEmpty():
        raise EmptySourceError(f"source holds no records: {source}")


def read_customer_file(spark: SparkSession, source: str) -> DataFrame:
    """Read a customer file, or a directory of part files, as strings. Raises if it is missing, empty or malformed."""
    return _read_csv_strict(spark, [source], CUSTOMER_FIELDS, multiline=True).select(
        *CUSTOMER_FIELDS
    )
