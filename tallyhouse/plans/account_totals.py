"""Per-account running totals used by all scoring jobs. Refreshes are incremental and read only new transactions."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.domain import MONEY_TOTAL_TYPE
from tallyhouse.operators import rfm
from tallyhouse.operators.constraints import TableSpec
from tallyhouse.operators.merges import merge_totals, apply_changes_to_totals
from tallyhouse.sources.warehouse import Warehouse

TOTALS = TableSpec(
    "account_totals",
    {
        "account_id": "string",
        "last_date": "date",
        "frequency": "bigint",
        "total_spend": MONEY_TOTAL_TYPE,
        "merge_action": "string",
    },
)

_VERSION_LABEL_PREFIX = "covers-"


def refresh_totals(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the per-account totals from the transactions table and return them.

    The totals are labelled with the last processed transactions version, and only rows added since then are read, so
    an interrupted run never double-counts or skips rows. If existing transactions were rewritten outside
    :func:`merge_and_update_totals`, the totals are fully recomputed.
    """
    transactions = warehouse.transactions
    table = warehouse.table(TOTALS)
    current_version = transactions.folder.version()
    new_transactions = None
    if commits := table.folder.current():
        processed_version = int(commits[-1].label.removeprefix(_VERSION_LABEL_PREFIX))
        if processed_version == current_version:
            return table.read()
        new_transactions = transactions.added_since(processed_version)

    if new_transactions is None:
        totals = rfm.account_totals(transactions.read()).withColumn(
            "merge_action", lit("INSERTED")
        )
    else:
        totals = merge_totals(table.read(), new_transactions)
    return table.replace(totals, f"{_VERSION_LABEL_PREFIX}{current_version}")


def merge_and_update_totals(
    warehouse: Warehouse, merge_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Run a status merge and apply its changes to the totals, if they exist. ``merge_fn`` returns the rows it wrote.

    A failure between the two steps leaves a stale version label on the totals, so the next refresh recomputes them.
    """
    transactions = warehouse.transactions
    table = warehouse.table(TOTALS)
    if not table.exists():
        return merge_fn()
    old_totals = refresh_totals(warehouse)
    written = merge_fn()
    new_totals = apply_changes_to_totals(
        old_totals, written.filter("merge_action <> 'UNCHANGED'"), transactions.read()
    )
    table.replace(new_totals, f"{_VERSION_LABEL_PREFIX}{transactions.folder.version()}")
    return written


def compute_scores_from_totals(warehouse: Warehouse) -> DataFrame:
    """Refresh the totals and score all accounts. Cut points are global, so inactive accounts are rescored too."""
    return rfm.score_metrics(
        rfm.add_rfm_metrics(refresh_totals(warehouse), warehouse.rules.as_of),
        warehouse.rules,
    )
