"""Lossless parsing of CSV files with headers from their lines (``file_name``, ``line_seq``, ``line_text``).

Spark's CSV reader silently drops extra fields. In multiline mode it reads each file in a single task, and an unclosed
quote consumes all later records. Parsing from lines lets any number of tasks share a file, and preserves a malformed
line without affecting the others.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    asc,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    get,
    isnull,
    lit,
    min_by,
    octet_length,
    regexp_count,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.csv_fields import (
    split_fields,
    strip_byte_order_mark,
    strip_carriage_return,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import add_running_totals
from tallyhouse.scratch import materialize

# Two quotes further apart than this are treated as two malformed lines rather than one multiline field.
_MAX_RECORD_BYTES = 16 * 1024 * 1024


class ParsedCsvFiles(NamedTuple):
    """The headers and records parsed from a set of CSV files.

    Attributes:
        headers: per ``file_name``, the header's ``names``, ``header_seq`` and whether it ``fits`` the expected fields.
        records: per non-empty data line, ``file_name``, ``line_seq``, ``fits``, the fields and ``malformed_text``.
    """

    headers: DataFrame
    records: DataFrame


def parse_files(
    lines: DataFrame, fields: Sequence[str], multiline: bool
) -> ParsedCsvFiles:
    """Parse ``fields``, which each header must match exactly, in any order. ``lines`` is scanned more than once.

    An empty field is null unless it is quoted, and a short line is padded with nulls. A line with too many fields or
    invalid quoting has null fields and keeps its raw text. With ``multiline``, a quoted field may span lines.
    """
    headers = materialize(_parse_headers(lines, fields))
    header_bytes, has_open_quotes = headers.selectExpr(
        f"coalesce(sum(octet_length(file_name) + {64 + 4 * len(fields)}), 0)",
        "bool_or(has_open_quotes)",
    ).first()
    field_indices = array(
        *[(array_position("names", name) - 1).cast("int") for name in fields]
    ).alias("places")
    layouts = headers.select(
        "file_name", "header_seq", "fits", "has_open_quotes", field_indices
    )
    data_lines = lookup_join(
        lines, layouts, ["file_name"], "line_seq", lookup_bytes=header_bytes
    )
    data_lines = data_lines.filter("line_seq > header_seq")
    if multiline and has_open_quotes:
        data_lines = data_lines.filter("NOT has_open_quotes").unionByName(
            _merge_multiline_records(data_lines.filter("has_open_quotes"))
        )

    tokenized = (
        data_lines.withColumn("line_text", strip_carriage_return(col("line_text")))
        .filter("line_text <> ''")
        .withColumn("values", split_fields(col("line_text"), empty_as_null=True))
        .withColumn("values", when(size("values") <= len(fields), col("values")))
    )
    field_columns = [
        get("values", get("places", index)).alias(name)
        for index, name in enumerate(fields)
    ]
    malformed_text = when(isnull("values"), col("line_text")).alias("malformed_text")
    return ParsedCsvFiles(
        headers,
        tokenized.select(
            "file_name", "line_seq", "fits", *field_columns, malformed_text
        ),
    )


def _has_odd_quotes() -> Column:
    """Return whether a line leaves a quoted field open, or closes one that an earlier line opened."""
    text = col("line_text")
    return text.contains('"') & (regexp_count(text, lit('"')) % 2 == 1)


def _parse_headers(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_seq").alias("header_seq"),
        min_by("line_text", "line_seq").alias("header"),
        bool_or(_has_odd_quotes()).alias("has_open_quotes"),
    )
    names = split_fields(strip_byte_order_mark(strip_carriage_return(col("header"))))
    headers = first_lines.withColumn("names", coalesce(names, array("header"))).drop(
        "header"
    )
    return headers.withColumn("fits", sort_array("names") == lit(sorted(fields)))


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each run of lines from an opening quote to its closing quote. Unclosed or oversized runs are not merged."""
    with_boundaries = lines.withColumn("is_end", _has_odd_quotes())
    with_counts = add_running_totals(
        with_boundaries,
        [asc("line_seq")],
        {"ends": col("is_end").cast("long")},
        ["file_name"],
    )
    with_run_ids = with_counts.withColumn(
        "run", expr("CASE WHEN is_end OR ends % 2 = 1 THEN (ends + 1) div 2 END")
    )
    fragments = materialize(with_run_ids.filter("run IS NOT NULL"))
    run_key = ["file_name", "run"]
    is_record = (count_if("is_end") == 2) & (
        F.sum(octet_length("line_text")) <= _MAX_RECORD_BYTES
    )
    validated = lookup_join(
        fragments,
        fragments.groupBy(*run_key).agg(is_record.alias("is_record")),
        run_key,
        row_id="line_seq",
    )

    merged_text = array_join(
        sort_array(collect_list(struct("line_seq", "line_text")))["line_text"], "\n"
    )
    file_columns = [
        name for name in lines.columns if name not in ("line_seq", "line_text")
    ]
    merged = validated.filter("is_record").groupBy("run", *file_columns)
    merged = merged.agg(
        F.min("line_seq").alias("line_seq"), merged_text.alias("line_text")
    )
    parts = (
        with_run_ids.filter("run IS NULL"),
        validated.filter("NOT is_record"),
        merged,
    )
    single_lines, unmerged_lines, multiline_records = (
        part.select(*lines.columns) for part in parts
    )
    return single_lines.union(unmerged_lines).union(multiline_records)
