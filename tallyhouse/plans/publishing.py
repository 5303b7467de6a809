"""Export the main tables and the latest rejects for consumers that do not use this library.

Each table is written to a fixed folder as plain Parquet or CSV with a header. The folder holds only the current rows.
"""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.concurrency import run_in_parallel
from tallyhouse.plans import backfill
from tallyhouse.plans.audit import generate_run_id
from tallyhouse.plans.customer_load import replace_customers
from tallyhouse.plans.segmentation import refresh_scores
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.tables import CsvTable
from tallyhouse.sources.versions import VersionedFolder
from tallyhouse.sources.warehouse import Warehouse


def publish_tables(
    warehouse: Warehouse, output_dir: str, run_id: str | None = None
) -> None:
    """Refresh the scores, then export transactions, customers, scores and rejects to ``output_dir``.

    Each folder is named after its table. No folder is updated until all four exports have been written.
    """
    refresh_scores(warehouse, run_id)
    tables = warehouse.transactions, warehouse.customers, warehouse.scores
    writers = {table.spec.name: table.read().write.parquet for table in tables}
    writers[backfill.REJECTS.name] = partial(
        write_csv, warehouse.table(backfill.REJECTS, CsvTable).read_or_empty()
    )
    with ExitStack() as stack:
        folders = {
            name: VersionedFolder(warehouse.spark, f"{output_dir.rstrip('/')}/{name}")
            for name in writers
        }
        write_tasks = [
            partial(writer, stack.enter_context(folders[name].writing()))
            for name, writer in writers.items()
        ]
        run_in_parallel(warehouse.spark, *write_tasks)


def load_and_publish(
    records: DataFrame,
    customer_records: DataFrame,
    warehouse: Warehouse,
    output_dir: str,
) -> None:
    """Append a feed's new transactions, overwrite the customers and publish the tables. This is idempotent.

    Incoming rows and scores are checked against their table constraints first, so a run that fails publishes nothing.
    """
    run_id = generate_run_id()
    run_in_parallel(
        warehouse.spark,
        lambda: backfill.append_feed(records, warehouse, run_id),
        lambda: backfill.write_rejects(records, warehouse),
        lambda: replace_customers(customer_records, warehouse),
    )
    publish_tables(warehouse, output_dir, run_id)
