"""Parse and validate CSV files of unknown schema, given as lines: ``file_name``, ``line_seq``, ``line_text``.

Each line needs its file's header and its position in the file, but file sizes are skewed: one file may hold a third
of all lines. Files are therefore split into blocks by ``line_seq``. Sequence numbers are unique within a file, so
block size is bounded, and per-file windows only process one summary row per block.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    asc,
    coalesce,
    col,
    count_if,
    expr,
    first,
    get,
    isnull,
    lit,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.domain import TRANSACTION_FIELDS
from tallyhouse.functions.csv_fields import (
    split_fields,
    strip_byte_order_mark,
    strip_carriage_return,
)
from tallyhouse.functions.numbers import is_number
from tallyhouse.functions.text import is_missing, null_if_missing
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import add_running_totals

_BLOCK_BITS = 16
_BLOCK_KEY = ["file_name", "block"]


def _assign_blocks(lines: DataFrame) -> DataFrame:
    block = shiftright("line_seq", _BLOCK_BITS).alias("block")
    return lines.select(
        "file_name",
        block,
        "line_seq",
        strip_carriage_return(col("line_text")).alias("line_text"),
    )


def index_blocks(lines: DataFrame) -> DataFrame:
    """Summarise each block: its file's header ``names`` and ``header_seq``, and data line counts in and before it."""
    blocks = (
        _assign_blocks(lines)
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.min(struct("line_seq", "line_text")).alias("top"),
            expr("count_if(line_text <> '') AS filled"),
        )
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    column_names = split_fields(strip_byte_order_mark(col("header.line_text")))
    return (
        blocks.withColumn("header", first("top").over(file_window))
        .withColumn(
            "data_lines",
            expr("filled - if(top = header AND header.line_text <> '', 1, 0)"),
        )
        .select(
            *_BLOCK_KEY,
            coalesce(column_names, array()).alias("names"),
            col("header.line_seq").alias("header_seq"),
            "data_lines",
            (F.sum("data_lines").over(file_window) - col("data_lines")).alias(
                "data_lines_before"
            ),
        )
    )


def _has_expected_header() -> Column:
    return sort_array("names") == lit(sorted(TRANSACTION_FIELDS))


def _get_data_lines(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the non-empty lines after the header, joined to their block metadata."""
    return (
        _assign_blocks(lines)
        .filter("line_text <> ''")
        .join(blocks, _BLOCK_KEY)
        .filter("line_seq > header_seq")
    )


def _parse_fields(data_lines: DataFrame) -> DataFrame:
    """Add ``fields``, which is null for a line with invalid quoting or with more fields than the header's ``width``."""
    parsed_df = data_lines.withColumn("fields", split_fields(col("line_text")))
    return parsed_df.withColumn(
        "fields", expr("if(size(fields) <= width, fields, NULL)")
    )


def _header_index(name: str) -> Column:
    """Return the index of the first header column called ``name``, or -1 if there is none."""
    return (array_position("names", name) - 1).cast("int")


def get_file_outcomes(blocks: DataFrame) -> DataFrame:
    """Return each file's data line count and outcome: READ, SKIPPED (unexpected header) or EMPTY."""
    files = blocks.groupBy("file_name", "names").agg(
        F.sum("data_lines").alias("data_lines")
    )
    outcome = (
        when(~_has_expected_header(), "SKIPPED")
        .when(col("data_lines") == 0, "EMPTY")
        .otherwise("READ")
    )
    return files.select("file_name", "data_lines", outcome.alias("outcome"))


def parse_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Parse one record per data line from files whose header has exactly the transaction fields, in any order.

    Short lines are padded with nulls. A malformed line has null fields and keeps its text in ``malformed_text``.
    """
    block_schemas = (
        blocks.filter(_has_expected_header())
        .withColumns(
            {
                "width": size("names"),
                "places": array(*map(_header_index, TRANSACTION_FIELDS)),
            }
        )
        .drop("names")
    )
    row_in_block = row_number().over(
        Window.partitionBy(*_BLOCK_KEY).orderBy("line_seq")
    )
    numbered_df = _get_data_lines(lines, block_schemas).withColumn(
        "record_no", col("data_lines_before") + row_in_block
    )
    return _parse_fields(numbered_df).select(
        "line_seq",
        "file_name",
        "record_no",
        *[
            null_if_missing(get("fields", get("places", index))).alias(name)
            for index, name in enumerate(TRANSACTION_FIELDS)
        ],
        expr("fields IS NULL AS is_malformed"),
        expr("if(fields IS NULL, line_text, NULL) AS malformed_text"),
    )


def build_feed(records: DataFrame, files: DataFrame) -> DataFrame:
    """Combine the well-formed records into one feed, assigning ``ingest_seq`` across files in file name order."""
    line_counts = files.filter("outcome = 'READ'").select("file_name", "data_lines")
    end_offsets = add_running_totals(
        line_counts, [asc("file_name")], {"lines_so_far": col("data_lines")}
    )
    return lookup_join(
        records.filter("NOT is_malformed"),
        end_offsets,
        ["file_name"],
        row_id="record_no",
    ).selectExpr(
        "lines_so_far - data_lines + record_no AS ingest_seq",
        "bigint(NULL) AS delivery_id",
        *TRANSACTION_FIELDS,
    )


def detect_schema_drift(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Report each file's column name and amount type drift from the transaction schema, ignoring column order."""
    block_schemas = blocks.select(
        *_BLOCK_KEY,
        "header_seq",
        size("names").alias("width"),
        _header_index("amount").alias("place"),
    )
    amount = col("amount")
    error_counts = (
        _parse_fields(_get_data_lines(lines, block_schemas))
        .select(
            "file_name",
            isnull("fields").alias("is_malformed"),
            get("fields", "place").alias("amount"),
        )
        .groupBy("file_name")
        .agg(
            count_if("is_malformed").alias("malformed_lines"),
            count_if(~is_missing(amount) & ~is_number(amount)).alias("text_amounts"),
        )
    )
    expected = lit(list(TRANSACTION_FIELDS))
    missing = array_except(expected, "names")
    unexpected = F.filter(
        "names",
        lambda name, index: ~array_contains(expected, name)
        | (array_position("names", name) <= index),
    )
    drift_status = (
        when(~_has_expected_header(), "NAME_DRIFT")
        .when(col("data_lines") == 0, "EMPTY")
        .when(col("text_amounts") > 0, "TYPE_DRIFT")
        .otherwise("OK")
    )
    return (
        blocks.groupBy("file_name", "names")
        .agg(F.sum("data_lines").alias("data_lines"))
        .join(error_counts, "file_name", "left")
        .fillna({"malformed_lines": 0, "text_amounts": 0})
        .select(
            "file_name",
            array_join(missing, ",").alias("missing_columns"),
            array_join(unexpected, ",").alias("unexpected_columns"),
            "data_lines",
            "malformed_lines",
            "text_amounts",
            drift_status.alias("verdict"),
        )
    )
