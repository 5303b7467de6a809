"""Streaming jobs that deduplicate raw records by transaction id and process the first occurrence.

Records must arrive in ``ingest_seq`` order across batches, or the stream fails; order within a batch does not matter.
Duplicates can arrive months later, so seen ids never expire. They are stored in a narrow table, which each batch scans
but does not shuffle. ``dropDuplicates`` would hold every id in executor state, and keep an arbitrary record instead of
the first.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.concurrency import run_in_parallel
from tallyhouse.domain import MONEY_TYPE, TRANSACTION_KEY
from tallyhouse.operators import cleaning
from tallyhouse.operators.constraints import TableSpec
from tallyhouse.operators.dedup import filter_by_positions
from tallyhouse.operators.joins import (
    KeyBloomFilter,
    lookup_join,
    prefilter_by_batch_keys,
)
from tallyhouse.plans import backfill
from tallyhouse.plans.account_totals import compute_scores_from_totals
from tallyhouse.plans.audit import AuditTrail
from tallyhouse.plans.insertion import deduplicate_and_insert
from tallyhouse.scratch import materialize
from tallyhouse.sources.feeds import FEED_COLUMNS
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.ordering import start_ordered_stream

QUARANTINE = replace(backfill.QUARANTINE, name="stream_quarantine")
LARGE_ALERTS = TableSpec(
    "large_alerts",
    {
        "ingest_seq": "bigint",
        "transaction_id": "string",
        "account_id": "string",
        "transaction_date": "date",
        "amount": MONEY_TYPE,
        "status": "string",
        "full_name": "string",
        "province": "string",
    },
)
LOAD_SEEN_IDS = TableSpec("transaction_load_seen_ids", {"transaction_id": "string"})
ALERTS_SEEN_IDS = TableSpec(
    "large_alerts_seen_ids", {"transaction_id": "string", "ingest_seq": "bigint"}
)


def start_transaction_load(
    records: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that inserts new valid rows, quarantines invalid ones and audits each batch's row counts."""
    return _start_load(records, warehouse, interval, rescore=False)


def start_rescoring_load(
    records: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start the transaction load, overwriting the scores after each batch using only account totals and new rows."""
    return _start_load(records, warehouse, interval, rescore=True)


def _start_load(
    records: DataFrame, warehouse: Warehouse, interval: str | None, rescore: bool
) -> StreamingQuery:
    name = "transaction_load"

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with AuditTrail(warehouse, name, run_id=label, label=label) as audit:
            audit.record("batch", **_load_batch(batch_df, label, warehouse))
            if rescore:
                warehouse.scores.replace(
                    compute_scores_from_totals(warehouse), check_key=False
                )

    return start_ordered_stream(
        records.select(*FEED_COLUMNS), name, warehouse, process_batch, interval
    )


def _load_batch(
    batch_df: DataFrame, label: str, warehouse: Warehouse
) -> dict[str, int]:
    seen_ids_table = warehouse.table(LOAD_SEEN_IDS)
    bloom_filter = KeyBloomFilter(batch_df.select(*TRANSACTION_KEY))
    result = deduplicate_and_insert(
        batch_df,
        warehouse,
        stored=warehouse.transactions.keys_for(
            batch_df, TRANSACTION_KEY, without=label, wanted=bloom_filter
        ),
        seen=seen_ids_table.keys_for(
            batch_df, TRANSACTION_KEY, without=label, wanted=bloom_filter
        ),
        label=label,
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.table(QUARANTINE).append(result.quarantined, label),
        lambda: seen_ids_table.append(result.new_ids, label),
    )
    return result.counts


def start_large_alerts(
    records: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append one alert per valid large transaction, enriched with the customer's profile at processing time."""

    def write_alerts(batch_df: DataFrame, label: str) -> None:
        large_df, positions_df = run_in_parallel(
            warehouse.spark,
            lambda: _enrich_large_transactions(batch_df, warehouse),
            lambda: _register_new_ids(
                batch_df, warehouse.table(ALERTS_SEEN_IDS), label
            ),
        )
        warehouse.table(LARGE_ALERTS).append(
            filter_by_positions(large_df, positions_df), label
        )

    return start_ordered_stream(
        records.select(*FEED_COLUMNS),
        LARGE_ALERTS.name,
        warehouse,
        write_alerts,
        interval,
    )


def _enrich_large_transactions(batch_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Left join customer name and province onto the batch's valid large transactions, including duplicates."""
    valid_df = cleaning.get_clean_rows(
        cleaning.validate_records(batch_df, warehouse.rules), "ingest_seq"
    )
    large_df = materialize(valid_df.filter("is_flagged = 1"))
    profiles_df = warehouse.customers.read().select(
        "account_id", "full_name", "province"
    )
    join_key = ["account_id"]
    return lookup_join(
        large_df,
        prefilter_by_batch_keys(profiles_df, large_df, join_key),
        join_key,
        row_id="ingest_seq",
        how="left",
    )


def _register_new_ids(
    batch_df: DataFrame, seen_ids_table: Table, label: str
) -> DataFrame:
    """Append previously unseen ids to ``seen_ids_table``, and return each with its earliest ``ingest_seq``."""
    seen_df = seen_ids_table.keys_for(
        batch_df, TRANSACTION_KEY, without=label
    ).withColumn("is_new", lit(False))
    incoming_df = batch_df.select(
        *seen_ids_table.spec.columns, lit(True).alias("is_new")
    )
    combined_df = seen_df.unionByName(incoming_df, allowMissingColumns=True)
    ids_df = combined_df.groupBy("transaction_id").agg(
        expr("min(ingest_seq) AS ingest_seq"), expr("bool_and(is_new) AS is_new")
    )
    return seen_ids_table.append(ids_df.filter("is_new"), label)
