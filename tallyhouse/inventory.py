"""Registry of all batch and streaming tables in a warehouse, used for lookup by name and table maintenance."""

from tallyhouse.models import clusters, outliers, quality
from tallyhouse.plans import (
    account_totals,
    audit,
    backfill,
    customer_load,
    inbox_intake,
    rescoring,
    segmentation,
    transaction_etl,
)
from tallyhouse.sources import feeds
from tallyhouse.sources.tables import ChangeLog, CsvTable, Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import ingest, settlement, totals

_BATCH_TABLES = (
    feeds.DELIVERED_FILES,
    feeds.NAMED_FILES,
    transaction_etl.LEDGER,
    transaction_etl.PROFILES,
    backfill.QUARANTINE,
    customer_load.QUARANTINE,
    inbox_intake.FILES,
    inbox_intake.RECORDS,
    inbox_intake.DRIFT,
    account_totals.TOTALS,
    segmentation.ORPHANS,
    rescoring.SEGMENT_CHANGES,
    totals.FEED_QUALITY,
    clusters.BEHAVIOUR_PROFILES,
    outliers.ACCOUNT_NORMS,
    quality.MODEL_QUALITY,
)
_CSV_TABLES = (
    transaction_etl.REJECTS,
    transaction_etl.REFUSALS,
    transaction_etl.MALFORMED_LINES,
    backfill.REJECTS,
)
_STREAM_APPEND_TABLES = (
    audit.AUDIT,
    ingest.QUARANTINE,
    ingest.LARGE_ALERTS,
    ingest.LOAD_SEEN_IDS,
    ingest.ALERTS_SEEN_IDS,
    settlement.CLOCK,
)
_STREAM_CHANGE_LOGS = (
    settlement.SETTLEMENTS,
    totals.DAILY_TOTALS,
    totals.ACCOUNT_STATE,
)


def _stream_tables(warehouse: Warehouse) -> list[Table | ChangeLog]:
    return [
        *map(warehouse.table, _STREAM_APPEND_TABLES),
        *map(warehouse.change_log, _STREAM_CHANGE_LOGS),
    ]


def existing_tables(warehouse: Warehouse) -> dict[str, Table | ChangeLog]:
    """Return the tables that exist in the warehouse, keyed by name."""
    tables = [
        warehouse.transactions,
        warehouse.customers,
        warehouse.scores,
        rescoring.score_history(warehouse),
        *map(warehouse.table, _BATCH_TABLES),
        *[warehouse.table(spec, CsvTable) for spec in _CSV_TABLES],
        *_stream_tables(warehouse),
    ]
    return {table.spec.name: table for table in tables if table.exists()}


def register_views(warehouse: Warehouse) -> None:
    """Register the current version of each table as a temporary view with the same name."""
    for name, table in existing_tables(warehouse).items():
        table.read().createOrReplaceTempView(name)


def compact(warehouse: Warehouse, transactions_too: bool = False) -> list[str]:
    """Compact the small files written by micro-batches and return the superseded directories, which new readers skip.

    Streams must be stopped cleanly first: after compaction, a retried batch can no longer overwrite its first attempt.
    """
    tables = _stream_tables(warehouse) + (
        [warehouse.transactions] if transactions_too else []
    )
    for table in tables:
        if len(table.folder.current()) > 1:
            table.compact()
    return [path for table in tables for path in table.folder.superseded()]
