"""Queries that run a streaming job over all available input and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import TRANSACTION_FIELDS
from tallyhouse.operators import rfm
from tallyhouse.queries import sql
from tallyhouse.queries.shared import create_warehouse, read_raw_feed
from tallyhouse.sources.inputs import read_input, stream_input
from tallyhouse.streaming import ingest, settlement, totals
from tallyhouse.streaming.ordering import replay_records

_FILES_PER_BATCH = 10_000


def _read_unordered_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_input(spark, data_dir, table, _FILES_PER_BATCH)


def stream_transaction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the streaming feed and load each transaction exactly once."""
    warehouse = create_warehouse(spark, data_dir)
    replay_records(
        read_raw_feed(spark, data_dir), ingest.start_transaction_load, warehouse
    )
    return warehouse.transactions.read().select(
        *TRANSACTION_FIELDS, "is_flagged", "ingest_seq"
    )


STREAM_TRANSACTION_LOAD_SQL = f"""
WITH {sql.VALIDATED_CTES} SELECT {sql.CLEANED_FIELDS}, is_flagged, ingest_seq FROM kept WHERE is_loadable"""


def stream_rescore_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the streaming feed to the stored transactions and refresh all scores after each micro-batch."""
    warehouse = create_warehouse(spark, data_dir, "transactions")
    replay_records(
        read_raw_feed(spark, data_dir), ingest.start_rescoring_load, warehouse
    )
    return warehouse.scores.read().select(*rfm.SCORE_COLUMNS)


STREAM_RESCORE_SEGMENTS_SQL = f"WITH {sql.APPENDED_CTES}, {sql.build_score_ctes('appended')} SELECT {sql.SCORE_FIELDS} FROM scores"


def stream_large_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per large transaction in the stream, enriched with the customer profile."""
    warehouse = create_warehouse(spark, data_dir, "customers")
    replay_records(read_raw_feed(spark, data_dir), ingest.start_large_alerts, warehouse)
    return warehouse.table(ingest.LARGE_ALERTS).read()


STREAM_LARGE_ALERTS_SQL = f"""
WITH {sql.VALIDATED_CTES}
SELECT ingest_seq, transaction_id, account_id, parsed_date AS transaction_date, parsed_amount AS amount, status,
       full_name, province
FROM kept LEFT JOIN stored_customers USING (account_id) WHERE is_clean AND is_flagged = 1"""


def stream_pending_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pending transactions to their outcomes in the stream, marking those unresolved after seven days overdue."""
    warehouse = create_warehouse(spark, data_dir)
    replay_records(
        read_raw_feed(spark, data_dir), settlement.start_pending_settlement, warehouse
    )
    return warehouse.change_log(settlement.SETTLEMENTS).read().drop("pending_seq")


STREAM_PENDING_SETTLEMENT_SQL = """
WITH pending AS (
    SELECT *, received_at + INTERVAL 168 HOURS AS deadline FROM raw_transactions
    WHERE status = 'PENDING' AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) = 1)
SELECT p.transaction_id, p.account_id, p.received_at AS pending_at, f.received_at AS resolved_at,
       coalesce(f.status, if((SELECT max(received_at) FROM raw_transactions) > deadline, 'OVERDUE', 'OPEN')) AS outcome
FROM pending p LEFT JOIN raw_transactions f
    ON f.transaction_id = p.transaction_id AND f.ingest_seq > p.ingest_seq
   AND f.status IN ('COMPLETED', 'FAILED', 'REVERSED') AND f.received_at BETWEEN p.received_at AND deadline
QUALIFY row_number() OVER (PARTITION BY p.transaction_id ORDER BY f.ingest_seq) = 1"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running daily counts of received and rejected records per source system."""
    warehouse = create_warehouse(spark, data_dir)
    raw_stream = _read_unordered_stream(spark, data_dir, "raw_transactions")
    read_deliveries = partial(read_input, spark, data_dir, "deliveries")
    totals.start_quality_monitor(
        raw_stream, read_deliveries, warehouse
    ).awaitTermination()
    return warehouse.table(totals.FEED_QUALITY).read()


STREAM_QUALITY_MONITOR_SQL = f"""
WITH {sql.VALIDATED_CTES}
SELECT coalesce(source_system, 'UNKNOWN') AS source_system, arrival_date, count(*) AS row_count,
       count(*) FILTER (rejection_reason = 'invalid_transaction_type') AS invalid_type,
       count(*) FILTER (rejection_reason = 'unparseable_date') AS bad_date,
       count(*) FILTER (rejection_reason = 'null_amount') AS bad_amount,
       100 * count(rejection_reason) / count(*) AS reject_pct
FROM judged LEFT JOIN deliveries USING (delivery_id) GROUP BY ALL"""


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals by transaction date and type, updating past dates for late-arriving records."""
    warehouse = create_warehouse(spark, data_dir)
    totals.start_daily_totals(
        _read_unordered_stream(spark, data_dir, "stored_transactions"), warehouse
    ).awaitTermination()
    return warehouse.change_log(totals.DAILY_TOTALS).read()


STREAM_DAILY_TOTALS_SQL = """
SELECT transaction_date, transaction_type, count(*) AS row_count, sum(greatest(amount, 0))::DECIMAL(28, 2) AS inflow,
       sum(greatest(-amount, 0))::DECIMAL(28, 2) AS outflow, count(*) FILTER (abs(amount) >= 5000) AS flagged_rows
FROM stored_transactions WHERE status = 'COMPLETED' GROUP BY ALL"""


def stream_rfm_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain every account's recency, frequency and monetary value from the stream of loaded transactions."""
    warehouse = create_warehouse(spark, data_dir)
    totals.start_account_state(
        _read_unordered_stream(spark, data_dir, "stored_transactions"), warehouse
    ).awaitTermination()
    return totals.read_account_state(warehouse).select(
        *totals.ACCOUNT_STATE.columns, "monetary_avg", "recency_days"
    )


STREAM_RFM_STATE_SQL = f"""
WITH {sql.SCORE_CTES}
SELECT account_id, first_date, last_date, frequency, total_spend, monetary_avg, recency_days FROM metrics"""
