"""Load a customer file as either a full refresh or an upsert."""

from pyspark.sql import DataFrame

from tallyhouse.concurrency import run_in_parallel
from tallyhouse.domain import CUSTOMER_FIELDS
from tallyhouse.operators.constraints import TableSpec
from tallyhouse.operators.customers import (
    get_invalid_customers,
    validate_customers,
    get_valid_customers,
)
from tallyhouse.operators.merges import count_merge_actions, merge_profiles
from tallyhouse.plans.audit import AuditTrail
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import CUSTOMERS, Warehouse

QUARANTINE = TableSpec(
    "customer_quarantine",
    {**dict.fromkeys(CUSTOMER_FIELDS, "string"), "quarantine_reason": "string"},
)


def replace_customers(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the customer table with the file's valid rows, quarantine the rest, and return the table.

    Accounts that are missing or invalid in the file are removed from the table.
    """
    return replace_with_judged(validate_customers(records), warehouse)


def replace_with_judged(judged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Like :func:`replace_customers`, but takes the output of :func:`validate_customers`."""
    return _publish(get_valid_customers(judged), warehouse.customers, judged, warehouse)


def upsert_customers(
    records: DataFrame, warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Upsert valid rows with a ``merge_action`` and quarantine the rest. Missing or invalid accounts are unchanged."""
    with AuditTrail(warehouse, "upsert_customers", run_id) as audit:
        validated = validate_customers(records)
        merged = merge_profiles(
            warehouse.customers.read_or_empty(), get_valid_customers(validated)
        )
        written = _publish(
            merged,
            warehouse.table(CUSTOMERS.with_columns(merge_action="string")),
            validated,
            warehouse,
        )
        audit.record("merge", **count_merge_actions(written))
        return written


def _publish(
    profiles: DataFrame, table: Table, judged: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite ``table`` with ``profiles`` and the quarantine with the file's invalid rows, and return the table."""
    written, _ = run_in_parallel(
        warehouse.spark,
        lambda: table.replace(profiles),
        lambda: warehouse.table(QUARANTINE).replace(get_invalid_customers(judged)),
    )
    return written
