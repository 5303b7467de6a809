"""Jobs that track scores over time: weekly snapshots and the segment change feed."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.operators import history, rfm
from tallyhouse.operators.constraints import PartitionSpec, TableSpec
from tallyhouse.plans.account_totals import compute_scores_from_totals
from tallyhouse.sources.tables import PartitionedTable
from tallyhouse.sources.warehouse import Warehouse

SEGMENT_CHANGES = TableSpec(
    "segment_changes",
    {
        "account_id": "string",
        "old_segment": "string",
        "new_segment": "string",
        "old_total": "int",
        "new_total": "int",
        "new_rows": "bigint",
        "changed_at": "timestamp",
    },
    defaults={"changed_at": "current_timestamp()"},
)


def score_history(warehouse: Warehouse) -> PartitionedTable:
    """Return the weekly snapshot table: the score table's columns and constraints, partitioned by ``as_of_date``."""
    scores_spec = warehouse.scores.spec
    columns = {
        "as_of_date": "date",
        **{name: scores_spec.columns[name] for name in rfm.SCORE_COLUMNS},
    }
    history_spec = replace(
        scores_spec,
        name="score_history",
        columns=columns,
        key=("as_of_date", *scores_spec.key),
    )
    return warehouse.table(
        replace(history_spec, partition=PartitionSpec("as_of_date", "as_of_date")),
        PartitionedTable,
    )


def rescore_weeks(
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    redo: bool = False,
    weeks_per_batch: int = 26,
) -> list[date]:
    """Backfill missing Sunday snapshots from ``start_date`` to ``end_date``, and return the dates scored.

    With ``redo``, existing snapshots in the range are overwritten. Progress is saved every ``weeks_per_batch`` weeks.
    """
    table = score_history(warehouse)
    completed_partitions = set() if redo else table.partitions()
    snapshot_dates = [
        day
        for day in history.list_sundays(start_date, end_date)
        if day.isoformat() not in completed_partitions
    ]
    transactions = warehouse.transactions.read()
    for offset in range(0, len(snapshot_dates), weeks_per_batch):
        batch = snapshot_dates[offset : offset + weeks_per_batch]
        table.replace_partitions(
            history.compute_score_snapshots(transactions, batch, warehouse.rules),
            check_key=False,
        )
    return snapshot_dates


def publish_segment_changes(warehouse: Warehouse) -> DataFrame:
    """Recompute scores, append segment changes to the feed, overwrite the score table and return the changes.

    The changes are labelled with the previous version of the score table. If the job fails between the two writes,
    the next run overwrites those changes instead of appending duplicates.
    """
    scores_table = warehouse.scores
    new_scores = compute_scores_from_totals(warehouse)
    changes = history.find_segment_changes(scores_table.read_or_empty(), new_scores)
    published = warehouse.table(SEGMENT_CHANGES).append(
        changes, f"after-{scores_table.folder.version()}"
    )
    scores_table.replace(new_scores)
    return published
