"""Streaming aggregations. Rows may arrive in any order, and there is no watermark because late rows must be kept.

Spark keeps the running sums in its state store and partially aggregates each batch before the shuffle, so hot keys do
not cause skew.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.domain import MONEY_TOTAL_TYPE, REJECTION_REASONS
from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.numbers import is_large_amount, money_total, percent
from tallyhouse.operators import cleaning, rfm
from tallyhouse.operators.constraints import TableSpec
from tallyhouse.operators.feed_health import add_source_system
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import start_stream

_REJECTION_REASON_BY_METRIC = dict(
    zip(("invalid_type", "bad_date", "bad_amount"), REJECTION_REASONS, strict=True)
)

FEED_QUALITY = TableSpec(
    "feed_quality",
    {
        "source_system": "string",
        "arrival_date": "date",
        "row_count": "bigint",
        **dict.fromkeys(_REJECTION_REASON_BY_METRIC, "bigint"),
        "reject_pct": "double",
    },
)
DAILY_TOTALS = TableSpec(
    "daily_totals",
    {
        "transaction_date": "date",
        "transaction_type": "string",
        "row_count": "bigint",
        "inflow": MONEY_TOTAL_TYPE,
        "outflow": MONEY_TOTAL_TYPE,
        "flagged_rows": "bigint",
    },
    key=("transaction_date", "transaction_type"),
)
ACCOUNT_STATE = TableSpec(
    "account_state",
    {
        "account_id": "string",
        "first_date": "date",
        "last_date": "date",
        "frequency": "bigint",
        "total_spend": MONEY_TOTAL_TYPE,
    },
    key=("account_id",),
)


def start_quality_monitor(
    records: DataFrame,
    read_deliveries: Callable[[], DataFrame],
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain received and rejected record counts per source system and day, including duplicates.

    State is kept per delivery, so source systems are joined to a few aggregates rather than to every record. The
    deliveries are reloaded for each batch because new ones arrive while the stream runs.
    """
    rejection_aggs = [
        count_if(col("rejection_reason") == reason).alias(name)
        for name, reason in _REJECTION_REASON_BY_METRIC.items()
    ]
    delivery_counts_df = (
        cleaning.validate_records(records, warehouse.rules)
        .groupBy("delivery_id", utc_date(col("received_at")).alias("arrival_date"))
        .agg(count("*").alias("row_count"), *rejection_aggs)
    )

    def write_quality_metrics(counts_df: DataFrame, label: str) -> None:
        source_metrics_df = (
            add_source_system(counts_df, read_deliveries())
            .groupBy("source_system", "arrival_date")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("row_count", *_REJECTION_REASON_BY_METRIC)
                ]
            )
            .withColumn(
                "reject_pct",
                percent(sum(map(col, _REJECTION_REASON_BY_METRIC)), col("row_count")),
            )
        )
        warehouse.table(FEED_QUALITY).replace(source_metrics_df, label)

    return start_stream(
        delivery_counts_df,
        FEED_QUALITY.name,
        warehouse,
        write_quality_metrics,
        interval,
        "complete",
    )


def start_daily_totals(
    transactions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain completed transaction totals by date and type. Late rows update their transaction date's totals."""
    totals_df = (
        rfm.filter_completed(transactions)
        .groupBy(*DAILY_TOTALS.key)
        .agg(
            count("*").alias("row_count"),
            money_total(expr("sum(if(amount > 0, amount, NULL))")).alias("inflow"),
            money_total(expr("sum(if(amount < 0, -amount, NULL))")).alias("outflow"),
            count_if(is_large_amount("amount", warehouse.rules.flag_threshold)).alias(
                "flagged_rows"
            ),
        )
    )
    return _start_upsert_stream(totals_df, DAILY_TOTALS, warehouse, interval)


def start_account_state(
    transactions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain per-account totals. Recency changes daily, so :func:`read_account_state` computes it at read time."""
    first_date = F.min("transaction_date").alias("first_date")
    totals_df = (
        rfm.filter_completed(transactions)
        .groupBy("account_id")
        .agg(first_date, *rfm.activity_total_aggs())
    )
    return _start_upsert_stream(totals_df, ACCOUNT_STATE, warehouse, interval)


def read_account_state(warehouse: Warehouse) -> DataFrame:
    """Return the stream's current account totals, with RFM metrics as of ``warehouse.rules.as_of``."""
    return rfm.add_rfm_metrics(
        warehouse.change_log(ACCOUNT_STATE).read(), warehouse.rules.as_of
    )


def _start_upsert_stream(
    totals_df: DataFrame, spec: TableSpec, warehouse: Warehouse, interval: str | None
) -> StreamingQuery:
    """Start a stream that upserts only the groups changed by each batch."""
    return start_stream(
        totals_df,
        spec.name,
        warehouse,
        warehouse.change_log(spec).upsert,
        interval,
        "update",
    )
