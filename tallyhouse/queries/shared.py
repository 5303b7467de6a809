"""Input readers and setup helpers shared by the queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import activity, rfm
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.scratch import materialize, new_scratch_path, get_scratch_root
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.feeds import ArchiveFeed, write_archive
from tallyhouse.sources.filesystem import temporary_folder
from tallyhouse.sources.inputs import read_input, read_rule_sets
from tallyhouse.sources.warehouse import Warehouse

# Inclusive start and end dates of the year-to-date reporting period.
PERIOD = (date(DEFAULT_RULES.as_of.year, 1, 1), DEFAULT_RULES.as_of)


def read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered transaction records, with their fields as unparsed strings."""
    return read_input(spark, data_dir, "raw_transactions")


def stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored transactions and add the large-amount flag, which the input table lacks."""
    return activity.add_large_amount_flag(
        read_input(spark, data_dir, "stored_transactions")
    )


def stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored customer profiles."""
    return read_input(spark, data_dir, "stored_customers")


def score_stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RFM metrics, scores and segment of each account with a completed stored transaction."""
    return rfm.score_accounts(read_input(spark, data_dir, "stored_transactions"))


def compare_all_rule_sets(
    spark: SparkSession,
    data_dir: str,
    compare: Callable[[Mapping[int, Rules]], DataFrame],
) -> DataFrame:
    """Apply ``compare`` to all configured rule sets in batches and union the results."""
    batch_results = [
        materialize(compare(rule_sets)) for rule_sets in read_rule_sets(spark, data_dir)
    ]
    return reduce(DataFrame.union, batch_results) if batch_results else compare({})


def create_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: str
) -> Warehouse:
    """Create a warehouse, initializing ``seed_tables`` (``transactions``, ``customers``) from the stored inputs."""
    readers = {"transactions": stored_transactions, "customers": stored_customers}
    initial_rows = {table: readers[table](spark, data_dir) for table in seed_tables}
    return Warehouse(
        spark, new_scratch_path(spark, "warehouse"), initial_rows=initial_rows
    )


@contextmanager
def feed_as_csv(spark: SparkSession, data_dir: str) -> Iterator[ArchiveFeed]:
    """Yield the unmodified raw feed as a CSV archive for the load job. The files are deleted on exit."""
    with temporary_folder(spark, get_scratch_root(spark)) as temp_dir:
        write_archive(read_raw_feed(spark, data_dir), temp_dir)
        yield ArchiveFeed(spark, temp_dir)


@contextmanager
def customers_as_csv(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield the path to a CSV copy of the raw customers for the customer jobs. The files are deleted on exit."""
    with temporary_folder(spark, get_scratch_root(spark)) as temp_dir:
        write_csv(read_input(spark, data_dir, "raw_customers"), temp_dir)
        yield temp_dir
