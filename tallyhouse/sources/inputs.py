"""Readers for the bank's input tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import CUSTOMER_FIELDS, TRANSACTION_FIELDS
from tallyhouse.rules import Rules
from tallyhouse.sources import filesystem
from tallyhouse.sources.csv_files import build_string_schema

SCHEMAS = {
    "raw_transactions": f"""
        ingest_seq bigint, delivery_id bigint, received_at timestamp, {build_string_schema(TRANSACTION_FIELDS)}""",
    "deliveries": "delivery_id bigint, source_system string, file_name string, received_at timestamp",
    "inbox_lines": "line_seq bigint, file_name string, line_text string",
    "raw_customers": build_string_schema(CUSTOMER_FIELDS),
    "stored_transactions": """
        transaction_id string, account_id string, transaction_date date, amount decimal(18,2),
        transaction_type string, merchant_category string, status string, loaded_at timestamp""",
    "stored_customers": """
        account_id string, full_name string, age int, province string, customer_since date, account_type string""",
    "rule_sets": """
        rule_set_id bigint, allowed_types array<string>, month_first boolean, flag_threshold decimal(18,2),
        score_bins int, high_value_min int, new_customer_min int, at_risk_min int, alert_pct int""",
}

RULE_SETS_PER_CHUNK = 100


def read_parquet(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read Parquet with the schema of the input ``table``. An explicit schema avoids a schema inference job."""
    filesystem.require_source(spark, source)
    return spark.read.schema(SCHEMAS[table]).parquet(source)


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{table}.parquet", table)


def read_stream(
    spark: SparkSession, source: str, table: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under ``source``, using the schema of the input ``table``."""
    filesystem.require_source(spark, source)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(source)


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table's files as a stream. Row order is not guaranteed."""
    # The streaming file source rejects a single file path, but accepts a glob matching either a file or a directory.
    return read_stream(
        spark, f"{data_dir}/{{{table}}}.parquet", table, max_files_per_batch
    )


def read_rule_sets(spark: SparkSession, data_dir: str) -> Iterator[dict[int, Rules]]:
    """Yield the configured rule sets keyed by id, in bounded chunks because they are embedded in the query plan."""
    configs = (
        row.asDict()
        for row in read_input(spark, data_dir, "rule_sets").toLocalIterator()
    )
    for chunk in batched(configs, RULE_SETS_PER_CHUNK):
        yield {
            config.pop("rule_set_id"): Rules.from_mapping(config) for config in chunk
        }
