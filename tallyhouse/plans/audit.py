"""Append-only audit trail of the rows each run read, dropped and wrote."""

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.constraints import TableSpec
from tallyhouse.scratch import create_small_df
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

AUDIT = TableSpec(
    "audit",
    {
        "run_id": "string",
        "stage": "string",
        "metric": "string",
        "value": "bigint",
        "logged_at": "timestamp",
    },
)


def generate_run_id() -> str:
    """Generate a unique run id. Jobs that share an id appear in the audit table as one run."""
    return uuid.uuid4().hex


class AuditTrail:
    """Context manager that collects a job's counts and appends them to the audit table on exit.

    If the block raises, the counts so far are still written, followed by a ``failed`` metric under the job's name.
    """

    def __init__(
        self, warehouse: Warehouse, job: str, run_id: str | None = None, label: str = ""
    ):
        self.run_id = run_id or generate_run_id()
        self._warehouse = warehouse
        self._job = job
        self._label = label
        self._entries: list[tuple] = []

    def record(self, stage: str, **counts: int) -> None:
        """Log the counts for ``stage`` and buffer them for the audit table."""
        log.info("%s %s: %s", self._job, stage, counts)
        now = datetime.now(timezone.utc)
        self._entries += [
            (self.run_id, stage, metric, value, now) for metric, value in counts.items()
        ]

    def __enter__(self) -> "AuditTrail":
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is not None:
            self.record(self._job, failed=1)
        entries = create_small_df(self._warehouse.spark, self._entries, AUDIT.schema)
        self._warehouse.table(AUDIT).append(entries.coalesce(1), self._label)


def read_run_audit(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Return the audit rows for ``run_id``."""
    return warehouse.table(AUDIT).read().filter(col("run_id") == run_id)
