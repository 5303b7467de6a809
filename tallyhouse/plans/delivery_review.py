"""Validate a batch of deliveries and determine the outcome of each line and file before anything is written.

Lines are parsed once and staged. Most are loadable, unflagged records whose id is unique within their file. A single
shuffle over a few columns finds the small set of exceptions, from which all counts are derived. The records to load
are then shuffled once to deduplicate by id, keeping the record from the earliest file.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, min_by, when

from tallyhouse.concurrency import run_in_parallel
from tallyhouse.domain import (
    DELIVERY_TRANSACTION_KEY,
    TRANSACTION_FIELDS,
    TRANSACTION_KEY,
)
from tallyhouse.operators import cleaning
from tallyhouse.operators.dedup import deduplicate_by_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.profiling import profile_columns
from tallyhouse.scratch import materialize, staged
from tallyhouse.sources.feeds import (
    BAD_HEADER,
    MALFORMED,
    UNDER_BAD_HEADER,
    in_deliveries,
)
from tallyhouse.sources.warehouse import Warehouse

LINE_COUNTS = (
    "rows_read",
    "malformed",
    "duplicates",
    "rejected",
    "clean",
    "flagged",
    "unloadable",
)

_VALIDATION_FLAGS = ("rejected", "flagged", "unloadable")


@dataclass(frozen=True)
class DeliveryReview:
    """Validation results for a batch of deliveries.

    Attributes:
        files: the ``outcome``, ``first_malformed_seq`` and :data:`LINE_COUNTS` of each non-empty delivery, keyed by id.
        profile: column statistics for each delivery, before cleaning.
        rejects: records that are the first occurrence of their id in a file and fail a cleaning rule.
        refusals: clean but unloadable records that cause their file to be refused.
        damaged_lines: malformed lines and headers that do not match the expected columns.
        new_rows: cleaned rows from loadable files, one per new id, taken from the earliest file.
    """

    files: dict[int, dict]
    profile: list[Row]
    rejects: DataFrame
    refusals: DataFrame
    damaged_lines: DataFrame
    new_rows: DataFrame


@contextmanager
def reviewed(lines: DataFrame, warehouse: Warehouse) -> Iterator[DeliveryReview]:
    """Yield a review of ``lines``, valid only inside the ``with`` block. Collects a few rows per delivery."""
    loadable_flag = (isnull("damage") & cleaning.is_loadable()).cast("int")
    with staged(
        cleaning.validate_records(lines, warehouse.rules).withColumn(
            "loadable", loadable_flag
        ),
        by=["loadable"],
    ) as validated:
        records = validated.filter("damage IS NULL")
        invalid_lines = validated.filter("loadable = 0")
        profile, (exception_records, delivery_stats) = run_in_parallel(
            lines.sparkSession,
            profile_columns(records, TRANSACTION_FIELDS, by=["delivery_id"]).collect,
            lambda: _find_exception_records(records, invalid_lines),
        )
        row_counts = {row.delivery_id: row.row_count for row in profile}
        files = {
            delivery_id: _build_file_entry(
                row_counts.get(delivery_id, 0), delivery_stats.get(delivery_id, {})
            )
            for delivery_id in {*row_counts, *delivery_stats}
        }

        invalid_keys = exception_records.filter("rejected OR unloadable").select(
            "delivery_id", "ingest_seq"
        )
        invalid_records = invalid_lines.join(
            invalid_keys.hint("merge"), invalid_keys.columns, "left_semi"
        )
        in_loaded_delivery = in_deliveries(
            [
                delivery_id
                for delivery_id, entry in files.items()
                if entry["outcome"] == "LOADED"
            ]
        )
        candidates = validated.filter("loadable = 1").filter(in_loaded_delivery)
        existing_keys = warehouse.transactions.keys_for(candidates, TRANSACTION_KEY)
        yield DeliveryReview(
            files,
            profile,
            cleaning.get_rejected_rows(invalid_records, "delivery_id"),
            cleaning.get_unloadable_rows(invalid_records, "delivery_id"),
            invalid_lines.filter(col("damage").isin(MALFORMED, BAD_HEADER)),
            _get_first_loadable_records(
                candidates, exception_records.filter(in_loaded_delivery), existing_keys
            ),
        )


def _find_exception_records(
    records: DataFrame, invalid_lines: DataFrame
) -> tuple[DataFrame, dict[int, dict]]:
    """Return first occurrences that are duplicated, rejected, flagged or unloadable, and counts per delivery."""
    is_clean = isnull("rejection_reason")
    flag_exprs = (
        ~is_clean,
        is_clean & (col("is_flagged") == 1),
        is_clean & (col("loadable") == 0),
    )
    first_occurrences = records.groupBy(*DELIVERY_TRANSACTION_KEY).agg(
        F.min("ingest_seq").alias("ingest_seq"),
        count("*").alias("copies"),
        *[
            min_by(flag_expr, "ingest_seq").alias(name)
            for name, flag_expr in zip(_VALIDATION_FLAGS, flag_exprs, strict=True)
        ],
    )
    exception_records = materialize(
        first_occurrences.filter(" OR ".join(["copies > 1", *_VALIDATION_FLAGS]))
    )
    parse_errors = invalid_lines.filter("damage IS NOT NULL").select(
        "delivery_id", "ingest_seq", "damage"
    )
    error_type = col("damage")
    delivery_stats = exception_records.unionByName(
        parse_errors, allowMissingColumns=True
    ).groupBy("delivery_id")
    delivery_stats = delivery_stats.agg(
        expr("coalesce(sum(copies - 1), 0) AS duplicates"),
        *[count_if(name).alias(name) for name in _VALIDATION_FLAGS],
        *[
            count_if(error_type == kind).alias(kind)
            for kind in (MALFORMED, BAD_HEADER, UNDER_BAD_HEADER)
        ],
        F.min(when(error_type == MALFORMED, col("ingest_seq"))).alias(
            "first_malformed_seq"
        ),
    )
    return exception_records, {
        row.delivery_id: row.asDict() for row in delivery_stats.collect()
    }


def _build_file_entry(record_count: int, stats: dict) -> dict:
    """Return a file's outcome and line counts. If its header is invalid, only ``rows_read`` is known."""
    if stats.get(BAD_HEADER):
        return {
            "outcome": "BAD_HEADER",
            **dict.fromkeys(LINE_COUNTS),
            "rows_read": stats[UNDER_BAD_HEADER],
        }
    counts = {name: stats.get(name, 0) for name in LINE_COUNTS}
    return counts | {
        "outcome": (
            "DAMAGED"
            if counts["malformed"]
            else "REFUSED" if counts["unloadable"] else "LOADED"
        ),
        "rows_read": record_count + counts["malformed"],
        "clean": record_count - counts["duplicates"] - counts["rejected"],
        "first_malformed_seq": stats.get("first_malformed_seq"),
    }


def _get_first_loadable_records(
    loadable: DataFrame, exception_records: DataFrame, existing_keys: DataFrame
) -> DataFrame:
    """Return the first loadable record per new id, skipping any whose first occurrence in its file was rejected."""
    rejected_keys = exception_records.filter("rejected AND copies > 1").select(
        *DELIVERY_TRANSACTION_KEY, "copies"
    )
    joined = lookup_join(
        loadable,
        rejected_keys,
        DELIVERY_TRANSACTION_KEY,
        row_id="ingest_seq",
        how="left",
        rows_per_key="copies",
    )
    cleaned = cleaning.get_clean_rows(
        joined.filter("copies IS NULL"), "delivery_id", "ingest_seq"
    )
    # Existing keys have a null delivery_id, so they sort first and take precedence over incoming duplicates.
    candidates = cleaned.unionByName(existing_keys, allowMissingColumns=True)
    deduplicated = deduplicate_by_key(
        candidates, order=["delivery_id", "ingest_seq"], source=loadable
    )
    return deduplicated.filter("delivery_id IS NOT NULL")
