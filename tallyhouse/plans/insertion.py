"""Insert step shared by the backfill and streaming loads: append new records and count all records by outcome."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.concurrency import run_in_parallel
from tallyhouse.operators import cleaning
from tallyhouse.operators.dedup import drop_duplicate_records, find_duplicate_keys
from tallyhouse.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class InsertResult:
    """Result of inserting a batch of records.

    Attributes:
        counts: ``rows_read``, ``duplicates``, the counts per validation outcome, ``already_stored`` and ``inserted``.
        quarantined: the raw rejected and unloadable records, with the failure reason.
        new_ids: every previously unseen ``transaction_id`` in the batch, regardless of validation outcome.
    """

    counts: dict[str, int]
    quarantined: DataFrame
    new_ids: DataFrame


def deduplicate_and_insert(
    records: DataFrame,
    warehouse: Warehouse,
    stored: DataFrame,
    seen: DataFrame | None = None,
    label: str = "",
) -> InsertResult:
    """Clean the first record of each id, and insert it if it is loadable and its id is not in ``stored``.

    Ids in ``seen`` appeared in an earlier batch, so all their records in this batch count as duplicates.
    """
    duplicate_keys = find_duplicate_keys(
        records, is_stored=stored, is_seen=stored.limit(0) if seen is None else seen
    )
    validated = drop_duplicate_records(
        cleaning.validate_records(records, warehouse.rules), duplicate_keys
    ).filter("NOT is_seen")
    new_rows = cleaning.get_loadable_rows(
        validated.filter("NOT is_stored"), "delivery_id", "ingest_seq"
    )
    inserted, exception_records, rows_read, (duplicate_count,) = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.transactions.append(new_rows, label, check_key=False),
        # Filter to the few invalid or flagged records before any shuffle. The other counts are derived by subtraction.
        lambda: materialize(
            validated.filter(~cleaning.is_loadable() | (col("is_flagged") == 1))
        ),
        records.count,
        duplicate_keys.selectExpr("coalesce(sum(copies - int(NOT is_seen)), 0)").first,
    )
    validation_counts, inserted_count = run_in_parallel(
        warehouse.spark,
        exception_records.agg(*cleaning.validation_count_aggs()).first,
        inserted.count,
    )
    clean_count = rows_read - duplicate_count - validation_counts.rejected
    counts = validation_counts.asDict() | {
        "rows_read": rows_read,
        "duplicates": duplicate_count,
        "clean": clean_count,
        "already_stored": clean_count - validation_counts.unloadable - inserted_count,
        "inserted": inserted_count,
    }

    invalid_records = exception_records.filter(
        ~cleaning.is_loadable() & ~col("is_stored")
    )
    id_sources = (
        inserted,
        invalid_records,
        duplicate_keys.filter("is_stored AND NOT is_seen"),
    )
    new_ids = reduce(
        DataFrame.union, [df.select("transaction_id") for df in id_sources]
    )
    return InsertResult(
        counts, cleaning.get_quarantined_rows(exception_records), new_ids
    )
