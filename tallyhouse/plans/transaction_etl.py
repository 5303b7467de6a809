"""Nightly transaction load: each delivered file is profiled, cleaned and loaded atomically.

Files are applied in id order but processed in batches. Each batch ends by recording its files in the ledger, and a
restart resumes with the files not yet recorded. Retrying an interrupted batch is idempotent: its profile and rejects
overwrite those of the previous attempt, rows that are already stored are skipped, and ``inserted`` counts the rows
written by both attempts.
"""

import logging
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql.functions import col, lit

from tallyhouse.concurrency import run_in_parallel
from tallyhouse.domain import TRANSACTION_FIELDS
from tallyhouse.errors import VerificationError
from tallyhouse.operators.activity import counts_by_type
from tallyhouse.operators.constraints import TableSpec, find_orphans
from tallyhouse.plans.audit import AuditTrail
from tallyhouse.plans.delivery_review import LINE_COUNTS, DeliveryReview, reviewed
from tallyhouse.scratch import create_small_df
from tallyhouse.sources.feeds import Feed, in_deliveries
from tallyhouse.sources.tables import CsvTable, Table
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_COUNT_COLUMNS = (*LINE_COUNTS, "inserted")
_DELIVERY_KEY_TYPES = {"numbering": "string", "delivery_id": "bigint"}
_RAW_COLUMN_TYPES = dict.fromkeys(TRANSACTION_FIELDS, "string")

LEDGER = TableSpec(
    "delivery_ledger",
    {
        **_DELIVERY_KEY_TYPES,
        "file_name": "string",
        "outcome": "string",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        "first_malformed_seq": "bigint",
        "run_id": "string",
    },
)
PROFILES = TableSpec(
    "delivery_profiles",
    {
        **_DELIVERY_KEY_TYPES,
        "column_name": "string",
        "row_count": "bigint",
        "missing_count": "bigint",
        "numeric_count": "bigint",
        "inferred_type": "string",
    },
)
REJECTS = TableSpec(
    "delivery_rejects",
    {**_DELIVERY_KEY_TYPES, **_RAW_COLUMN_TYPES, "rejection_reason": "string"},
)
REFUSALS = TableSpec(
    "delivery_refusals",
    {**_DELIVERY_KEY_TYPES, **_RAW_COLUMN_TYPES, "refusal_reason": "string"},
)
MALFORMED_LINES = TableSpec(
    "delivery_damaged_lines",
    {
        **_DELIVERY_KEY_TYPES,
        "ingest_seq": "bigint",
        "damage": "string",
        "line_text": "string",
    },
)

_OUTCOME_MESSAGES = {
    "BAD_HEADER": f"its header does not name exactly the transaction fields; see table {MALFORMED_LINES.name}",
    "EMPTY": "it has no records",
    "DAMAGED": f"it has lines with broken quoting or too many fields; see table {MALFORMED_LINES.name}",
    "REFUSED": f"it has clean records that cannot be stored; see table {REFUSALS.name}",
}


@dataclass(frozen=True)
class LoadReport:
    """A run's load counts and the row counts of the transactions table after the run."""

    run_id: str
    files: dict[str, int]
    inserted: int
    total_rows: int
    flagged_rows: int
    rows_by_type: dict[str, int]


def run_transaction_etl(
    feed: Feed,
    warehouse: Warehouse,
    max_files: int | None = None,
    files_per_step: int = 1_000,
    run_id: str | None = None,
) -> LoadReport:
    """Load the deliveries of ``feed`` that are not yet in the ledger, deferring any beyond ``max_files`` to a later run.

    A file's outcome is the first that applies: BAD_HEADER, EMPTY (no records), DAMAGED (a malformed line), REFUSED (a
    clean row violates the table's constraints) or LOADED. Any outcome other than LOADED is logged as an error and does
    not block other files. Ids that are already stored or were loaded from an earlier file are skipped.
    """
    with AuditTrail(warehouse, "transaction_etl", run_id) as audit:
        rows_before = (
            warehouse.transactions.read().count()
            if warehouse.transactions.exists()
            else 0
        )
        outcome_counts, inserted_count = Counter(), 0
        for delivery_ids in _iter_pending_batches(
            feed, warehouse, max_files, files_per_step
        ):
            entries, written_count = _load_delivery_batch(
                feed, delivery_ids, warehouse, audit.run_id
            )
            audit.record(
                "load",
                **{
                    name: sum(entry[name] or 0 for entry in entries)
                    for name in _COUNT_COLUMNS
                },
            )
            outcome_counts.update(entry["outcome"] for entry in entries)
            inserted_count += written_count

        warehouse.transactions.create_if_absent()
        total_rows = rows_before + inserted_count
        flagged_rows, rows_by_type = _verify_row_count(warehouse, total_rows, audit)
        return LoadReport(
            audit.run_id,
            dict(outcome_counts),
            inserted_count,
            total_rows,
            flagged_rows,
            rows_by_type,
        )


def _iter_pending_batches(
    feed: Feed, warehouse: Warehouse, max_files: int | None, files_per_step: int
) -> Iterator[list[int]]:
    """Yield pending delivery ids in ascending order, in batches of at most ``files_per_step``."""
    processed = (
        warehouse.table(LEDGER)
        .read_or_empty()
        .filter(col("numbering") == feed.numbering)
    )
    pending = find_orphans(feed.deliveries(), processed, ["delivery_id"])
    remaining, file_limit = pending, math.inf if max_files is None else max_files
    while batch := [
        row.delivery_id
        for row in remaining.orderBy("delivery_id").take(
            min(files_per_step, file_limit)
        )
    ]:
        yield batch
        if len(batch) < files_per_step:
            return
        remaining, file_limit = pending.filter(
            col("delivery_id") > batch[-1]
        ), file_limit - len(batch)


def _load_delivery_batch(
    feed: Feed, delivery_ids: list[int], warehouse: Warehouse, run_id: str
) -> tuple[list[dict], int]:
    """Load a batch and record it in the ledger. Return its entries and the number of rows written by this attempt.

    Rows and ledger entries share a write label, so rows with no matching entries come from an interrupted attempt.
    """
    ledger = warehouse.table(LEDGER)
    transactions = warehouse.transactions
    prefix = f"load-{feed.numbering}-"
    ledger_versions = {write.label: write.version for write in ledger.folder.current()}
    last_batch_version = max(
        (
            ledger_versions[label]
            for label in ledger_versions
            if label.startswith(prefix) or not label
        ),
        default=0,
    )
    attempt_label = f"{prefix}try-{transactions.folder.version() + 1}"
    batch_label = f"{prefix}after-{last_batch_version}"

    with reviewed(feed.read(delivery_ids), warehouse) as review:
        written_counts, _ = run_in_parallel(
            warehouse.spark,
            lambda: transactions.append_counting(
                review.new_rows, "delivery_id", attempt_label
            ),
            lambda: _write_review_results(
                review, feed.numbering, warehouse, batch_label
            ),
        )

    load_labels = {
        write.label
        for write in transactions.folder.current()
        if write.label.startswith(prefix)
    }
    inserted_counts = written_counts + _count_loaded_rows_per_delivery(
        transactions, load_labels - {attempt_label, *ledger_versions}, delivery_ids
    )
    file_names = feed.file_names(delivery_ids)
    empty_file_entry = {"outcome": "EMPTY", **dict.fromkeys(LINE_COUNTS, 0)}
    entries = [
        {
            "numbering": feed.numbering,
            "delivery_id": delivery_id,
            "file_name": file_names.get(delivery_id),
            "run_id": run_id,
        }
        | review.files.get(delivery_id, empty_file_entry)
        | {"inserted": inserted_counts[delivery_id]}
        for delivery_id in delivery_ids
    ]
    _append_entries(ledger, entries, attempt_label)
    for entry in entries:
        if reason := _OUTCOME_MESSAGES.get(entry["outcome"]):
            name = entry["file_name"] or f"delivery {entry['delivery_id']}"
            log.error("%s is %s: %s", name, entry["outcome"], reason)
    return entries, written_counts.total()


def _write_review_results(
    review: DeliveryReview, numbering: str, warehouse: Warehouse, label: str
) -> None:
    """Write the profile and the rejected, refused and malformed lines, overwriting any earlier attempt of the batch."""
    profile = [{"numbering": numbering, **row.asDict()} for row in review.profile]
    write_tasks = [partial(_append_entries, warehouse.table(PROFILES), profile, label)]
    for spec, df in (
        (REJECTS, review.rejects),
        (REFUSALS, review.refusals),
        (MALFORMED_LINES, review.damaged_lines),
    ):
        with_numbering = df.withColumn("numbering", lit(numbering))
        write_tasks.append(
            partial(warehouse.table(spec, CsvTable).append, with_numbering, label)
        )
    run_in_parallel(warehouse.spark, *write_tasks)


def _append_entries(table: Table, entries: list[dict], label: str) -> None:
    rows = [[entry.get(name) for name in table.spec.columns] for entry in entries]
    table.append(
        create_small_df(table.spark, rows, table.spec.schema).coalesce(1), label
    )


def _count_loaded_rows_per_delivery(
    transactions: Table, labels: set[str], delivery_ids: list[int]
) -> Counter:
    """Count the rows written under any of ``labels`` for each of the given deliveries."""
    if not labels:
        return Counter()
    loaded_rows = transactions.read_labelled(labels).filter(in_deliveries(delivery_ids))
    return Counter(dict(loaded_rows.groupBy("delivery_id").count().collect()))


def _verify_row_count(
    warehouse: Warehouse, expected_rows: int, audit: AuditTrail
) -> tuple[int, dict[str, int]]:
    """Raise if the stored row count is not ``expected_rows``. Return the flagged count and the row counts by type."""
    # Safe to collect: one row per allowed transaction type.
    type_counts = (
        counts_by_type(warehouse.transactions.read()).drop("total_rows").collect()
    )
    rows_by_type = {row.transaction_type: row["count"] for row in type_counts}
    total_rows = sum(rows_by_type.values())
    flagged_rows = sum(row.flagged for row in type_counts)
    audit.record(
        "verify", total_rows=total_rows, flagged_rows=flagged_rows, **rows_by_type
    )
    if total_rows != expected_rows:
        raise VerificationError(
            f"the transactions table holds {total_rows} rows instead of {expected_rows}"
        )
    return flagged_rows, rows_by_type
