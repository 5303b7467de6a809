"""CLI command handlers and their options. Each handler's docstring is used as its help text."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse import inventory
from tallyhouse.errors import DataError
from tallyhouse.models.jobs import MODELS, run_model
from tallyhouse.plans import (
    backfill,
    customer_load,
    inbox_intake,
    publishing,
    rescoring,
    transaction_etl,
)
from tallyhouse.plans.campaigns import export_campaign_lists
from tallyhouse.plans.dashboard import run_dashboard
from tallyhouse.plans.end_to_end import DASHBOARD_FOLDER, run_all
from tallyhouse.plans.reports import REPORTS, build_report
from tallyhouse.plans.segmentation import run_segmentation
from tallyhouse.plans.volume_check import find_low_volume_deliveries
from tallyhouse.queries.catalog import get_all_queries
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.session import build_session
from tallyhouse.sources.csv_files import read_customer_file, read_lines
from tallyhouse.sources.feeds import ArchiveFeed, Feed, FileFeed, LineFeed, TableFeed
from tallyhouse.sources.inputs import read_parquet, read_stream
from tallyhouse.sources.tables import Table
from tallyhouse.sources.versions import VersionedFolder
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import ingest, settlement, totals

Option = tuple[str, dict]
Handler = Callable[[Namespace], None]

COMMANDS: dict[str, tuple[Handler, tuple[Option, ...]]] = {}


def _option(flag: str, help_text: str, **kwargs: object) -> Option:
    return flag, {"help": help_text, **kwargs}


def _flag_option(flag: str, help_text: str) -> Option:
    return _option(flag, help_text, action="store_true")


def _register_command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, options
        return handler

    return register


_WAREHOUSE_OPTIONS = (
    _option("--warehouse", "the folder that holds the tables", required=True),
    _option("--rules", "a JSON file with thresholds that differ from the defaults"),
)
_FILE_FEED_OPTIONS = (
    _option("source", "a transaction CSV file, or a folder or pattern of them"),
    _option(
        "--layout",
        "files: each file is a delivery, in order of arrival; named: each file name is one, in order of names, with "
        "one record per line; archive or parquet: CSV or Parquet rows with delivery_id and ingest_seq",
        choices=("files", "named", "archive", "parquet"),
        default="files",
    ),
    _flag_option(
        "--single-line", "a line break inside quotes is damage, not part of the field"
    ),
)
_CUSTOMER_FILE_OPTION = _option(
    "customer_file", "the customer CSV file, or a folder of its parts"
)
_STREAM_SOURCE_OPTIONS = (
    _option("source", "the folder in which Parquet files appear"),
    _option(
        "--interval",
        'keep polling, as in "1 minute", instead of stopping when caught up',
    ),
    _option("--max-files", "files per batch", type=int),
)
_OUTPUT_OPTIONS = (
    _option(
        "--output",
        "write the whole result to this new Parquet folder instead of showing it",
    ),
    _option("--rows", "rows to show", type=int, default=20),
)

# Maps each stream name to its start function and the input table that defines its source schema.
_STREAMS = {
    "load": (ingest.start_transaction_load, "raw_transactions"),
    "load-and-rescore": (ingest.start_rescoring_load, "raw_transactions"),
    "large-alerts": (ingest.start_large_alerts, "raw_transactions"),
    "settlement": (settlement.start_pending_settlement, "raw_transactions"),
    "daily-totals": (totals.start_daily_totals, "stored_transactions"),
    "account-state": (totals.start_account_state, "stored_transactions"),
}


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(
        build_session(),
        args.warehouse,
        Rules.from_json(args.rules) if args.rules else DEFAULT_RULES,
    )


def _open_feed(args: Namespace, warehouse: Warehouse) -> Feed:
    if args.layout == "archive":
        return ArchiveFeed(warehouse.spark, args.source)
    if args.layout == "named":
        return LineFeed(read_lines(warehouse.spark, args.source), warehouse)
    if args.layout == "parquet":
        return TableFeed(read_parquet(warehouse.spark, args.source, "raw_transactions"))
    return FileFeed(args.source, warehouse, multiline=not args.single_line)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


@_register_command(
    "run-all", *_FILE_FEED_OPTIONS, _CUSTOMER_FILE_OPTION, *_WAREHOUSE_OPTIONS
)
def _run_all(args: Namespace) -> None:
    """Load, segment and publish the dashboard as one audited run."""
    warehouse = _open_warehouse(args)
    print("run", run_all(_open_feed(args, warehouse), args.customer_file, warehouse))


@_register_command(
    "load",
    *_FILE_FEED_OPTIONS,
    _option("--max-files", "leave the rest to a later run", type=int),
    *_WAREHOUSE_OPTIONS,
)
def _load(args: Namespace) -> None:
    """Clean and load delivered transaction CSV files, each whole or not at all."""
    warehouse = _open_warehouse(args)
    report = transaction_etl.run_transaction_etl(
        _open_feed(args, warehouse), warehouse, args.max_files
    )
    print(report)
    low_volume_deliveries = find_low_volume_deliveries(warehouse, report.run_id)
    if not low_volume_deliveries.isEmpty():
        print("These files are much shorter than their sender's previous one:")
        low_volume_deliveries.orderBy("delivery_id").show(
            sum(report.files.values()), truncate=False
        )
    if failed_count := sum(report.files.values()) - report.files.get("LOADED", 0):
        raise DataError(
            f"{failed_count} files were not loaded; table {transaction_etl.LEDGER.name} says which and why"
        )


@_register_command(
    "segment",
    _CUSTOMER_FILE_OPTION,
    _option(
        "--as-of", "the day from which recency is counted", type=date.fromisoformat
    ),
    _flag_option("--require-profiles", "fail if a scored account has no profile"),
    *_WAREHOUSE_OPTIONS,
)
def _segment(args: Namespace) -> None:
    """Score and segment all accounts, and replace the customer and score tables."""
    print(
        run_segmentation(
            args.customer_file, _open_warehouse(args), args.as_of, args.require_profiles
        )
    )


@_register_command(
    "dashboard",
    *[
        _option(flag, "a location other than the warehouse's own")
        for flag in ("--scores", "--customers", "--output")
    ],
    *_WAREHOUSE_OPTIONS,
)
def _dashboard(args: Namespace) -> None:
    """Publish the datasets behind the dashboard, and warn if too many accounts are at risk."""
    warehouse = _open_warehouse(args)
    scores, customers = (
        Table(warehouse.spark, location, table.spec) if location else table
        for location, table in (
            (args.scores, warehouse.scores),
            (args.customers, warehouse.customers),
        )
    )
    print(
        run_dashboard(
            scores,
            customers,
            args.output or warehouse.path(DASHBOARD_FOLDER),
            warehouse.rules,
        )
    )


@_register_command(
    "backfill",
    _option("source", "Parquet in the layout of raw_transactions"),
    _flag_option("--update-status", "let a redelivery change the stored status"),
    *_WAREHOUSE_OPTIONS,
)
def _backfill(args: Namespace) -> None:
    """Load a whole Parquet feed as one input, setting bad rows aside."""
    warehouse = _open_warehouse(args)
    job = backfill.upsert_statuses if args.update_status else backfill.append_feed
    job(read_parquet(warehouse.spark, args.source, "raw_transactions"), warehouse)


@_register_command(
    "customers",
    _CUSTOMER_FILE_OPTION,
    _flag_option("--merge", "keep accounts that the file lacks"),
    *_WAREHOUSE_OPTIONS,
)
def _load_customers(args: Namespace) -> None:
    """Replace the customer table from a CSV file, or merge the file into it."""
    warehouse = _open_warehouse(args)
    job = (
        customer_load.upsert_customers
        if args.merge
        else customer_load.replace_customers
    )
    job(read_customer_file(warehouse.spark, args.customer_file), warehouse)


@_register_command(
    "inbox",
    _option("source", "a folder or pattern of CSV files"),
    _flag_option("--strict", "fail unless every file is OK"),
    _flag_option("--load", "also add the records to the transactions table"),
    *_WAREHOUSE_OPTIONS,
)
def _process_inbox(args: Namespace) -> None:
    """Check agency files for layout drift, then read those with the right header."""
    warehouse = _open_warehouse(args)
    lines = read_lines(warehouse.spark, args.source)
    inbox_intake.check_schema_drift(lines, warehouse, args.strict)
    job = inbox_intake.load_inbox if args.load else inbox_intake.read_inbox
    job(lines, warehouse)


@_register_command(
    "rescore-weeks",
    _option("first", "the first day of the range", type=date.fromisoformat),
    _option("last", "the last day of the range", type=date.fromisoformat),
    _flag_option("--redo", "replace existing snapshots too"),
    *_WAREHOUSE_OPTIONS,
)
def _backfill_weekly_scores(args: Namespace) -> None:
    """Add the missing weekly snapshots to the score history."""
    print(
        *rescoring.rescore_weeks(
            _open_warehouse(args), args.first, args.last, args.redo
        ),
        sep="\n",
    )


@_register_command("segment-changes", *_WAREHOUSE_OPTIONS)
def _record_segment_changes(args: Namespace) -> None:
    """Score again and add the accounts whose segment changed to the change feed."""
    print(
        rescoring.publish_segment_changes(_open_warehouse(args)).count(),
        "accounts changed segment",
    )


@_register_command(
    "campaigns", _option("output", "the folder for the export"), *_WAREHOUSE_OPTIONS
)
def _export_campaigns(args: Namespace) -> None:
    """Export ranked contact lists per campaign and province, and print where they are."""
    warehouse = _open_warehouse(args)
    export_campaign_lists(warehouse, args.output)
    print(VersionedFolder(warehouse.spark, args.output).latest_path())


@_register_command(
    "publish",
    _option("output", "the folder under which the tables are published"),
    _option(
        "--load",
        "first load a Parquet feed and a customer CSV",
        nargs=2,
        metavar=("FEED", "CUSTOMER_FILE"),
    ),
    *_WAREHOUSE_OPTIONS,
)
def _publish(args: Namespace) -> None:
    """Publish transactions, customers, fresh scores and rejects as plain files at fixed paths."""
    warehouse = _open_warehouse(args)
    if args.load:
        records = read_parquet(warehouse.spark, args.load[0], "raw_transactions")
        publishing.load_and_publish(
            records,
            read_customer_file(warehouse.spark, args.load[1]),
            warehouse,
            args.output,
        )
    else:
        publishing.publish_tables(warehouse, args.output)


@_register_command(
    "stream",
    _option("name", "the stream to run", choices=_STREAMS),
    *_STREAM_SOURCE_OPTIONS,
    *_WAREHOUSE_OPTIONS,
)
def _run_stream(args: Namespace) -> None:
    """Process the Parquet files that appear in a folder, resuming where the stream last stopped."""
    warehouse = _open_warehouse(args)
    start_stream, schema_name = _STREAMS[args.name]
    records = read_stream(warehouse.spark, args.source, schema_name, args.max_files)
    start_stream(records, warehouse, args.interval).awaitTermination()


@_register_command(
    "monitor",
    *_STREAM_SOURCE_OPTIONS,
    _option("deliveries", "Parquet in the layout of deliveries"),
    *_WAREHOUSE_OPTIONS,
)
def _monitor(args: Namespace) -> None:
    """Keep daily counts of arriving and of unreadable records for each sender, as a stream."""
    warehouse = _open_warehouse(args)
    records = read_stream(
        warehouse.spark, args.source, "raw_transactions", args.max_files
    )
    read_deliveries = partial(
        read_parquet, warehouse.spark, args.deliveries, "deliveries"
    )
    totals.start_quality_monitor(
        records, read_deliveries, warehouse, args.interval
    ).awaitTermination()


@_register_command(
    "model", _option("name", "the model to fit", choices=MODELS), *_WAREHOUSE_OPTIONS
)
def _fit_model(args: Namespace) -> None:
    """Fit a model to the warehouse's tables, store its result there, and print where."""
    print(run_model(args.name, _open_warehouse(args)).folder.latest_path())


@_register_command(
    "report",
    _option("name", "one of: %(choices)s", choices=REPORTS, metavar="name"),
    *_OUTPUT_OPTIONS,
    *_WAREHOUSE_OPTIONS,
)
def _render_report(args: Namespace) -> None:
    """Draw a report from the warehouse's tables."""
    _write_or_show(build_report(args.name, _open_warehouse(args)), args)


@_register_command(
    "sql",
    _option("statement", "a Spark SQL query"),
    *_OUTPUT_OPTIONS,
    *_WAREHOUSE_OPTIONS,
)
def _run_sql(args: Namespace) -> None:
    """Run Spark SQL over the warehouse's tables, which SHOW TABLES lists."""
    warehouse = _open_warehouse(args)
    inventory.register_views(warehouse)
    _write_or_show(warehouse.spark.sql(args.statement), args)


@_register_command(
    "compact",
    _flag_option("--transactions", "rewrite the transactions table too"),
    *_WAREHOUSE_OPTIONS,
)
def _compact(args: Namespace) -> None:
    """Merge the small writes that stopped streams have left, and print the folders that are no longer read."""
    print(*inventory.compact(_open_warehouse(args), args.transactions), sep="\n")


@_register_command(
    "query",
    _option(
        "name",
        "a name that the command queries lists",
        choices=get_all_queries(),
        metavar="name",
    ),
    _option("data_dir", "the folder that holds the input tables"),
    *_OUTPUT_OPTIONS,
)
def _query(args: Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    _write_or_show(get_all_queries()[args.name](build_session(), args.data_dir), args)


@_register_command("queries")
def _list_queries(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in get_all_queries().items():
        print(f"{name}: {query.__doc__}")
