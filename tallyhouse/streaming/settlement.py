"""Match pending transactions to their final status as records arrive in ``ingest_seq`` order.

A stream-stream join would need a watermark, which drops late records, and would keep every duplicate of a hot id in
one task. The settlements table holds the state instead: each batch selects the rows it can affect and upserts those
that changed. The candidates are rows whose deadline has not passed, plus the few matched by a late record. For all
other rows only the ids are scanned, and they are not shuffled regardless of batch size.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.constraints import TableSpec
from tallyhouse.operators.dedup import deduplicate_by_key
from tallyhouse.operators.joins import lookup_join, prefilter_by_batch_keys
from tallyhouse.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.ordering import start_ordered_stream

FINAL_STATUSES = ("COMPLETED", "FAILED", "REVERSED")

SETTLEMENTS = TableSpec(
    "settlements",
    {
        "transaction_id": "string",
        "account_id": "string",
        "pending_seq": "bigint",
        "pending_at": "timestamp",
        "resolved_at": "timestamp",
        "outcome": "string",
    },
    key=("transaction_id",),
)
CLOCK = TableSpec(
    "settlement_clock", {"before_micros": "bigint", "after_micros": "bigint"}
)


def start_pending_settlement(
    records: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    patience: timedelta = timedelta(days=7),
) -> StreamingQuery:
    """Match each id's first PENDING record to the first final status received within the ``patience`` timeout.

    An unresolved id has the outcome OPEN, or OVERDUE once the stream has seen any record received after its deadline.
    """
    timeout_micros = patience // timedelta(microseconds=1)

    def upsert_settlements(batch_df: DataFrame, label: str) -> None:
        settlements_table = warehouse.change_log(SETTLEMENTS)
        previous_micros, current_micros = _advance_high_watermark(
            batch_df, label, warehouse
        )
        pending_df = batch_df.filter(
            "status = 'PENDING' AND transaction_id IS NOT NULL"
        )
        final_status_df = batch_df.filter(col("status").isin(*FINAL_STATUSES)).drop(
            "account_id"
        )
        state_filter = (
            None
            if previous_micros is None
            else partial(
                _filter_updatable_settlements,
                finals=final_status_df,
                clock=previous_micros,
                patience=timeout_micros,
            )
        )
        updatable_df = settlements_table.read(label, state_filter)
        known_ids_df = settlements_table.keys_for(pending_df, without=label)
        unresolved_df = materialize(_waiting(pending_df, updatable_df, known_ids_df))
        elapsed_micros = lit(current_micros) - unix_micros("pending_at")
        outcome = coalesce(
            "final_status",
            when(elapsed_micros > timeout_micros, "OVERDUE").otherwise("OPEN"),
        )
        updated_df = unresolved_df.join(
            _resolve_pending(final_status_df, unresolved_df, timeout_micros),
            "transaction_id",
            "left",
        )
        settlements_table.upsert(
            updated_df.filter(~outcome.eqNullSafe(col("outcome"))).withColumn(
                "outcome", outcome
            ),
            label,
        )

    projected_df = records.select(
        "ingest_seq", "received_at", "transaction_id", "account_id", "status"
    )
    return start_ordered_stream(
        projected_df, SETTLEMENTS.name, warehouse, upsert_settlements, interval
    )


def _filter_updatable_settlements(
    settlements: DataFrame, finals: DataFrame, clock: int, patience: int
) -> DataFrame:
    """Return the settlements a batch can update, given the high watermark ``clock`` and the timeout ``patience``.

    Both are in microseconds. A settlement past its deadline can only be resolved by a late final status whose
    ``received_at`` is before the high watermark.
    """
    is_recent = col("pending_at") >= timestamp_micros(lit(clock - patience))
    late_df = finals.filter(col("received_at") < timestamp_micros(lit(clock)))
    return settlements.filter(is_recent).union(
        prefilter_by_batch_keys(
            settlements.filter(~is_recent), late_df, SETTLEMENTS.key
        )
    )


def _waiting(pending: DataFrame, in_play: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return the unresolved settlements from ``in_play``, plus a null-outcome row for each new id in ``pending``."""
    incoming_df = pending.drop("status").withColumnsRenamed(
        {"ingest_seq": "pending_seq", "received_at": "pending_at"}
    )
    # Known ids have a null pending_seq, which sorts first, so deduplication drops their incoming records.
    candidates_df = incoming_df.unionByName(known_ids, allowMissingColumns=True)
    earliest_df = deduplicate_by_key(candidates_df, order="pending_seq", source=pending)
    unresolved_df = in_play.filter("resolved_at IS NULL").drop("resolved_at")
    return unresolved_df.unionByName(
        earliest_df.filter("pending_seq IS NOT NULL"), allowMissingColumns=True
    )


def _resolve_pending(
    finals: DataFrame, unresolved_df: DataFrame, timeout_micros: int
) -> DataFrame:
    """Return ``final_status`` and ``resolved_at`` for each unresolved id settled by a record in ``finals``."""
    pending_df = unresolved_df.select("transaction_id", "pending_seq", "pending_at")
    within_timeout = (unix_micros("received_at") - unix_micros("pending_at")).between(
        0, timeout_micros
    )
    matched_df = lookup_join(
        finals, pending_df, ["transaction_id"], row_id="ingest_seq"
    )
    return deduplicate_by_key(
        matched_df.filter(within_timeout & expr("ingest_seq > pending_seq")),
        source=finals,
    ).selectExpr(
        "transaction_id", "status AS final_status", "received_at AS resolved_at"
    )


def _advance_high_watermark(
    batch_df: DataFrame, label: str, warehouse: Warehouse
) -> tuple[int | None, int | None]:
    """Store and return the stream's maximum ``received_at`` before and after this batch, in microseconds."""
    watermark_table = warehouse.table(CLOCK)
    previous_df = watermark_table.read_or_empty(without=label).selectExpr(
        "after_micros AS before_micros", "after_micros"
    )
    timestamps_df = previous_df.union(
        batch_df.selectExpr("NULL", "unix_micros(received_at)")
    )
    watermark_df = timestamps_df.agg(
        *[F.max(name).alias(name) for name in CLOCK.columns]
    )
    return tuple(watermark_table.append(watermark_df, label).first())
