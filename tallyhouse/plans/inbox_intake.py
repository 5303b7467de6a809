"""Ingest agency transaction files, which may not match the expected schema."""

import logging
from itertools import batched

from pyspark.sql import DataFrame

from tallyhouse.concurrency import run_in_parallel
from tallyhouse.domain import TRANSACTION_FIELDS
from tallyhouse.errors import EmptySourceError, SchemaDriftError
from tallyhouse.operators import inbox
from tallyhouse.operators.constraints import TableSpec
from tallyhouse.plans.backfill import append_feed
from tallyhouse.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FILES = TableSpec(
    "inbox_files", {"file_name": "string", "data_lines": "bigint", "outcome": "string"}
)
RECORDS = TableSpec(
    "inbox_records",
    {
        "line_seq": "bigint",
        "file_name": "string",
        "record_no": "bigint",
        **dict.fromkeys(TRANSACTION_FIELDS, "string"),
        "is_malformed": "boolean",
        "malformed_text": "string",
    },
)
DRIFT = TableSpec(
    "schema_drift",
    {
        "file_name": "string",
        "missing_columns": "string",
        "unexpected_columns": "string",
        "data_lines": "bigint",
        "malformed_lines": "bigint",
        "text_amounts": "bigint",
        "verdict": "string",
    },
)

_MAX_FILES_PER_MESSAGE = 100


def read_inbox(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse, store and return the records of every file with a valid header.

    Malformed lines keep their raw text for review. Skipped and empty files are listed in ``inbox_files``. Raises
    :class:`EmptySourceError` if the inbox has no data lines.
    """
    blocks = materialize(inbox.index_blocks(lines))

    def write_records() -> DataFrame:
        if blocks.filter("data_lines > 0").isEmpty():
            raise EmptySourceError("no file in the inbox has a data line")
        return warehouse.table(RECORDS).replace(inbox.parse_records(lines, blocks))

    def report_file_outcomes() -> None:
        files = warehouse.table(FILES).replace(inbox.get_file_outcomes(blocks))
        _log_findings(
            files.filter("outcome <> 'READ'").select("file_name", "outcome"),
            logging.WARNING,
            "gave no records",
        )

    records, _ = run_in_parallel(warehouse.spark, write_records, report_file_outcomes)
    return records


def load_inbox(
    lines: DataFrame, warehouse: Warehouse, run_id: str | None = None
) -> dict[str, int]:
    """Read the inbox, clean and insert its records with :func:`append_feed`, and return the load counts."""
    records = read_inbox(lines, warehouse)
    return append_feed(
        materialize(inbox.build_feed(records, warehouse.table(FILES).read())),
        warehouse,
        run_id,
    )


def check_schema_drift(
    lines: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Check each file for schema drift, then store and return the results.

    Every failing file is logged by name. With ``strict``, any failure also raises :class:`SchemaDriftError`.
    """
    drift_results = warehouse.table(DRIFT).replace(
        inbox.detect_schema_drift(lines, materialize(inbox.index_blocks(lines)))
    )
    failures = drift_results.filter("verdict <> 'OK'").select("file_name", "verdict")
    count, last_batch_summary = _log_findings(
        failures, logging.ERROR, "failed the layout check"
    )
    if count and strict:
        raise SchemaDriftError(
            f"{count} files failed the layout check and are all logged, among them: {last_batch_summary}"
        )
    return drift_results


def _log_findings(findings: DataFrame, level: int, problem: str) -> tuple[int, str]:
    """Log file names and findings in batches. Return the total file count and the summary of the last batch."""
    count, batch_summary = 0, ""
    for batch in batched(
        findings.sortWithinPartitions("file_name").toLocalIterator(),
        _MAX_FILES_PER_MESSAGE,
    ):
        count = count + len(batch)
        batch_summary = ", ".join(f"{name} ({finding})" for name, finding in batch)
        log.log(level, "files that %s: %s", problem, batch_summary)
    return count, batch_summary
