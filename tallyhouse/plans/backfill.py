"""Backfill jobs that process a whole feed as one batch. Unlike the nightly load, bad rows never block valid ones."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_date

from tallyhouse.concurrency import run_in_parallel
from tallyhouse.domain import REJECTION_REASONS, TRANSACTION_FIELDS, TRANSACTION_KEY
from tallyhouse.operators import cleaning
from tallyhouse.operators.constraints import TableSpec, apply_defaults
from tallyhouse.operators.joins import prefilter_by_batch_keys
from tallyhouse.operators.merges import (
    count_merge_actions,
    get_latest_statuses,
    merge_statuses,
    find_status_changes,
)
from tallyhouse.plans.account_totals import merge_and_update_totals
from tallyhouse.plans.audit import AuditTrail
from tallyhouse.plans.insertion import deduplicate_and_insert
from tallyhouse.scratch import materialize, staged
from tallyhouse.sources.tables import CsvTable, PartitionedTable
from tallyhouse.sources.warehouse import Warehouse

_RAW_COLUMN_TYPES = dict.fromkeys(TRANSACTION_FIELDS, "string")

REJECTS = TableSpec("rejects", {**_RAW_COLUMN_TYPES, "rejection_reason": "string"})
QUARANTINE = TableSpec(
    "quarantine",
    {"ingest_seq": "bigint", **_RAW_COLUMN_TYPES, "quarantine_reason": "string"},
)


def write_rejects(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the rejects CSV with the raw rejected rows from ``records``, then read it back and return it.

    The CSV is overwritten even when there are no rejects, so stale rejects are never mistaken for new ones.
    """
    return warehouse.table(REJECTS, CsvTable).replace(
        cleaning.get_deduplicated_rejects(records, warehouse.rules)
    )


def append_feed(
    records: DataFrame, warehouse: Warehouse, run_id: str | None = None
) -> dict[str, int]:
    """Deduplicate by id, keeping the first record. Insert new rows that are valid and loadable; quarantine bad ones.

    Returns the ``unloadable``, ``already_stored`` and ``inserted`` row counts and the new ``total_rows``. The load is
    idempotent: a rerun inserts nothing.
    """
    table = warehouse.transactions
    with AuditTrail(warehouse, "append_feed", run_id) as audit:
        result = deduplicate_and_insert(
            records, warehouse, stored=table.keys_for(records, TRANSACTION_KEY)
        )
        write_quarantine = partial(_append_to_quarantine, result.quarantined, warehouse)
        total_rows, _ = run_in_parallel(
            warehouse.spark, table.read().count, write_quarantine
        )
        validation_counts = {
            name: result.counts[name]
            for name in (*REJECTION_REASONS, "clean", "flagged")
        }
        load_counts = {
            name: result.counts[name]
            for name in ("unloadable", "already_stored", "inserted")
        }
        load_counts["total_rows"] = total_rows
        audit.record("extract", rows_read=result.counts["rows_read"])
        audit.record(
            "transform",
            duplicates_removed=result.counts["duplicates"],
            **validation_counts
        )
        audit.record("load", **load_counts)
        return load_counts


def upsert_statuses(
    records: DataFrame, warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Upsert all loadable records into the transactions table, so a redelivered record can advance its status.

    Returns the updated table with each row's ``merge_action``. Only month partitions with changes are rewritten, and
    their old rows stay readable until all the new ones are written. The account totals and the buckets of existing
    ids, if present, are updated incrementally.
    """
    with AuditTrail(warehouse, "upsert_statuses", run_id) as audit:
        validated = cleaning.validate_records(records, warehouse.rules)
        table = warehouse.transactions
        incoming = apply_defaults(
            cleaning.get_loadable_rows(validated, "delivery_id", "ingest_seq"),
            table.spec,
        )
        existing = prefilter_by_batch_keys(
            table.read_or_empty(), records, TRANSACTION_KEY
        )
        merged, _ = run_in_parallel(
            warehouse.spark,
            lambda: _rewrite_changed_months(
                find_status_changes(existing, get_latest_statuses(incoming)), warehouse
            ),
            lambda: _append_to_quarantine(
                materialize(cleaning.get_quarantined_rows(validated)), warehouse
            ),
        )
        audit.record("merge", **count_merge_actions(merged))
        return merged


def _rewrite_changed_months(
    pending_changes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    table = warehouse.transactions
    month = unix_date(table.partition)
    with staged(pending_changes, by=["merge_action"]) as changes:
        # Safe to collect: at most one row per calendar month.
        months = [row[0] for row in changes.select(month).distinct().collect()]
        merged = merge_statuses(
            table.read_or_empty().filter(month.isin(months)), changes
        )
        target_table = warehouse.table(
            table.spec.with_columns(merge_action="string"), PartitionedTable
        )
        rewrite = partial(
            target_table.revise_partitions,
            merged,
            col("merge_action") == "INSERTED",
            check_key=False,
        )
        rewritten = (
            merge_and_update_totals(warehouse, rewrite) if months else merged.limit(0)
        )
    table.create_if_absent()
    return (
        table.read()
        .filter(~month.isin(months))
        .withColumn("merge_action", lit("UNCHANGED"))
        .union(rewritten)
    )


def _append_to_quarantine(rows: DataFrame, warehouse: Warehouse) -> None:
    """Append the ``rows`` that are not already quarantined, so reprocessing a feed adds no duplicates."""
    table = warehouse.table(QUARANTINE)
    table.append(
        rows.subtract(prefilter_by_batch_keys(table.read(), rows, ["ingest_seq"]))
        if table.exists()
        else rows
    )
