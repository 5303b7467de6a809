"""Tests that streaming results match batch results across micro-batches and a mid-batch crash."""

import random
from dataclasses import replace
from datetime import timedelta
from itertools import batched
from pathlib import Path

import pytest

from tallyhouse import inventory
from tallyhouse.domain import TRANSACTION_FIELDS
from tallyhouse.operators import cleaning, joins, rfm
from tallyhouse.plans.audit import AUDIT
from tallyhouse.queries import streams
from tallyhouse.queries.shared import (
    read_raw_feed,
    stored_customers,
    stored_transactions,
)
from tallyhouse.sources.inputs import read_input, read_stream
from tallyhouse.streaming import ingest, settlement, totals
from tallyhouse.streaming.ordering import replay_records
from tests.awkward_tables import TABLES, WEEK, write_tables
from tests.builders import (
    NOON,
    crash_when_publishing,
    build_input_df,
    raw_transaction,
    collect_sorted_rows,
    stored,
)
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def tangled_tables(spark, tmp_path_factory):
    """Write a synthetic feed with frequent duplicate IDs, valid and invalid rows, and out-of-order arrival times."""
    choice = random.Random(0).choice
    records = [
        raw_transaction(
            choice([None, *[f"S{number}" for number in range(80)]]),
            account_id=choice(["A", "A", "B", "stranger", None]),
            amount=choice(["-10", "25", "9000", None]),
            status=choice(["PENDING", "PENDING", "COMPLETED", "FAILED", "settled"]),
            received_at=NOON + timedelta(days=index // 10 + choice(range(-9, 3))),
        )
        for index in range(300)
    ]
    return write_tables(
        spark,
        str(tmp_path_factory.mktemp("tangled")),
        TABLES | {"raw_transactions": records},
    )


@pytest.fixture(params=["small_tables", "tangled_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def run_with_crash_and_retry(start, warehouse, records_df, table_name):
    """Stream ``records_df`` in three batches. The second crashes while publishing ``table_name`` and is retried."""
    landing_path = warehouse.path("landing")

    def run_stream():
        start(
            read_stream(warehouse.spark, landing_path, "raw_transactions"), warehouse
        ).awaitTermination()

    ingest_seqs = [seq for (seq,) in collect_sorted_rows(records_df, "ingest_seq")]
    for batch_index, batch_seqs in enumerate(
        batched(ingest_seqs, len(ingest_seqs) // 3 + 1)
    ):
        records_df.filter(
            records_df.ingest_seq.between(batch_seqs[0], batch_seqs[-1])
        ).write.mode("append").parquet(landing_path)
        if batch_index == 1:
            with crash_when_publishing(table_name):
                run_stream()
        else:
            run_stream()


def feed_stream(start, warehouse, schema_name, rows):
    """Append ``rows`` to the landing directory and run the stream until all available data is processed."""
    landing_path = warehouse.path("landing")
    build_input_df(warehouse.spark, schema_name, rows).write.mode("append").parquet(
        landing_path
    )
    start(
        read_stream(warehouse.spark, landing_path, schema_name), warehouse
    ).awaitTermination()


def test_load_writes_transactions_quarantine_and_audit_exactly_once(
    spark, warehouse, tables
):
    records_df = read_raw_feed(spark, tables)
    run_with_crash_and_retry(
        ingest.start_transaction_load, warehouse, records_df, "audit"
    )
    loaded_df = warehouse.transactions.read().select(
        *TRANSACTION_FIELDS, "is_flagged", "ingest_seq"
    )
    assert_matches_sql(loaded_df, streams.STREAM_TRANSACTION_LOAD_SQL, tables)
    quarantined_rows = collect_sorted_rows(
        cleaning.get_quarantined_rows(cleaning.deduplicate_and_validate(records_df))
    )
    assert (
        collect_sorted_rows(warehouse.table(ingest.QUARANTINE).read())
        == quarantined_rows
    )

    counts = dict(
        warehouse.table(AUDIT).read().groupBy("metric").sum("value").collect()
    )
    assert (
        counts["rows_read"]
        == records_df.count()
        == counts["duplicates"] + len(quarantined_rows) + counts["inserted"]
    )
    assert counts["inserted"] == loaded_df.count()
    assert collect_sorted_rows(
        warehouse.table(ingest.LOAD_SEEN_IDS).read()
    ) == collect_sorted_rows(records_df.select("transaction_id").distinct())


def test_deduplicates_null_and_rejected_ids_across_batches(spark, warehouse):
    warehouse.create_tables()
    large_amount = {"amount": "9000"}
    first_batch = [raw_transaction(None), raw_transaction("rejected", amount=None)]
    second_batch = [
        raw_transaction(key, ingest_seq=seq, **large_amount)
        for seq, key in enumerate([None, "rejected", "new"], start=2)
    ]
    for records in (first_batch, second_batch):
        feed_stream(
            ingest.start_transaction_load, warehouse, "raw_transactions", records
        )
        feed_stream(ingest.start_large_alerts, warehouse, "raw_transactions", [])
    for table in (warehouse.transactions, warehouse.table(ingest.LARGE_ALERTS)):
        assert collect_sorted_rows(table.read(), "transaction_id") == [("new",)]
    assert collect_sorted_rows(
        warehouse.table(ingest.QUARANTINE).read(), "ingest_seq"
    ) == [(0,), (1,)]


@pytest.mark.parametrize(
    "start",
    [
        ingest.start_transaction_load,
        ingest.start_large_alerts,
        settlement.start_pending_settlement,
    ],
)
def test_out_of_order_batch_fails_stream(warehouse, start):
    warehouse.create_tables()
    feed_stream(
        start, warehouse, "raw_transactions", [raw_transaction("T", ingest_seq=9)]
    )
    with pytest.raises(
        Exception, match="starts at ingest_seq 1, but the stream has reached 9"
    ):
        feed_stream(
            start,
            warehouse,
            "raw_transactions",
            [raw_transaction("U", ingest_seq=1), raw_transaction("V", ingest_seq=10)],
        )
    assert warehouse.transactions.read().filter("transaction_id <> 'T'").isEmpty()


def test_replay_processes_all_records_in_evenly_sized_batches(
    spark, warehouse, tangled_tables
):
    replay_records(
        read_raw_feed(spark, tangled_tables), ingest.start_transaction_load, warehouse
    )
    batch_sizes = [
        size
        for (size,) in collect_sorted_rows(
            warehouse.table(AUDIT).read().filter("metric = 'rows_read'"), "value"
        )
    ]
    assert sum(batch_sizes) == 300 and batch_sizes == pytest.approx([100] * 3, abs=10)


def test_restart_with_new_checkpoint_preserves_loaded_rows(
    spark, warehouse, monkeypatch
):
    feed_stream(
        ingest.start_transaction_load,
        warehouse,
        "raw_transactions",
        [raw_transaction("T1")],
    )

    def redirect_path(self, name):
        should_redirect = name.startswith(("stream_progress", "landing"))
        return str(Path(self.root, "afresh" if should_redirect else "", name))

    monkeypatch.setattr(type(warehouse), "path", redirect_path)
    feed_stream(
        ingest.start_transaction_load,
        warehouse,
        "raw_transactions",
        [raw_transaction("T2", ingest_seq=1)],
    )
    assert collect_sorted_rows(warehouse.transactions.read(), "transaction_id") == [
        ("T1",),
        ("T2",),
    ]


def test_rescoring_counts_retried_batch_once(spark, warehouse, tables):
    warehouse = replace(
        warehouse, initial_rows={"transactions": stored_transactions(spark, tables)}
    )
    run_with_crash_and_retry(
        ingest.start_rescoring_load,
        warehouse,
        read_raw_feed(spark, tables),
        "rfm_scores",
    )
    scores_df = warehouse.scores.read().select(*rfm.SCORE_COLUMNS)
    assert_matches_sql(scores_df, streams.STREAM_RESCORE_SEGMENTS_SQL, tables)
    assert warehouse.scores.folder.version() == 3
    expected_ids_df = read_raw_feed(spark, tables).select("transaction_id").distinct()
    assert collect_sorted_rows(
        warehouse.table(ingest.LOAD_SEEN_IDS).read()
    ) == collect_sorted_rows(expected_ids_df)


def test_crash_after_saving_seen_ids_loses_no_alerts(spark, warehouse, tables):
    warehouse = replace(
        warehouse, initial_rows={"customers": stored_customers(spark, tables)}
    )
    run_with_crash_and_retry(
        ingest.start_large_alerts,
        warehouse,
        read_raw_feed(spark, tables),
        "large_alerts",
    )
    assert_matches_sql(
        warehouse.table(ingest.LARGE_ALERTS).read(),
        streams.STREAM_LARGE_ALERTS_SQL,
        tables,
    )


def test_open_transactions_are_recovered_after_crash(spark, warehouse, tables):
    run_with_crash_and_retry(
        settlement.start_pending_settlement,
        warehouse,
        read_raw_feed(spark, tables),
        "settlements",
    )
    outcomes_df = (
        warehouse.change_log(settlement.SETTLEMENTS).read().drop("pending_seq")
    )
    assert_matches_sql(outcomes_df, streams.STREAM_PENDING_SETTLEMENT_SQL, tables)


def test_batch_too_large_to_broadcast_does_not_shuffle_old_settlements(
    warehouse, monkeypatch
):
    def spy_on_waiting(pending_df, active_df, known_ids_df):
        shuffled_row_counts.append(active_df.count() + known_ids_df.count())
        return original_waiting(pending_df, active_df, known_ids_df)

    later_arrival = {"received_at": NOON + 3 * WEEK}
    history = [
        *(raw_transaction(f"old{number}", status="PENDING") for number in range(50)),
        raw_transaction("open", status="PENDING", **later_arrival),
    ]
    feed_stream(
        settlement.start_pending_settlement, warehouse, "raw_transactions", history
    )
    shuffled_row_counts = []
    original_waiting = settlement._waiting
    monkeypatch.setattr(settlement, "_waiting", spy_on_waiting)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    status_updates = [
        ("old0", "PENDING"),
        ("old0", "COMPLETED"),
        ("open", "FAILED"),
        ("new", "PENDING"),
    ]
    batch = [
        raw_transaction(key, status=status, ingest_seq=seq, **later_arrival)
        for seq, (key, status) in enumerate(status_updates, start=100)
    ]
    feed_stream(
        settlement.start_pending_settlement, warehouse, "raw_transactions", batch
    )

    outcomes = dict(
        collect_sorted_rows(
            warehouse.change_log(settlement.SETTLEMENTS).read(),
            "transaction_id",
            "outcome",
        )
    )
    assert outcomes == {f"old{number}": "OVERDUE" for number in range(50)} | {
        "open": "FAILED",
        "new": "OPEN",
    }
    assert shuffled_row_counts == [2]


def test_streams_resume_after_table_compaction(spark, warehouse, tangled_tables):
    records_df = read_raw_feed(spark, tangled_tables)
    landing_path = warehouse.path("landing")
    for start_seq in (0, 100, 200):
        superseded_folders = inventory.compact(warehouse, transactions_too=True)
        records_df.filter(
            records_df.ingest_seq.between(start_seq, start_seq + 99)
        ).write.mode("append").parquet(landing_path)
        for start in (
            ingest.start_transaction_load,
            settlement.start_pending_settlement,
        ):
            start(
                read_stream(spark, landing_path, "raw_transactions"), warehouse
            ).awaitTermination()

    assert sum("/settlements/" in folder for folder in superseded_folders) == 2
    loaded_df = warehouse.transactions.read().select(
        *TRANSACTION_FIELDS, "is_flagged", "ingest_seq"
    )
    assert_matches_sql(loaded_df, streams.STREAM_TRANSACTION_LOAD_SQL, tangled_tables)
    outcomes_df = (
        warehouse.change_log(settlement.SETTLEMENTS).read().drop("pending_seq")
    )
    assert_matches_sql(
        outcomes_df, streams.STREAM_PENDING_SETTLEMENT_SQL, tangled_tables
    )


def test_quality_monitor_counts_retried_batch_once(spark, warehouse, small_tables):
    def start_monitor(stream_df, target_warehouse):
        return totals.start_quality_monitor(
            stream_df,
            lambda: read_input(spark, small_tables, "deliveries"),
            target_warehouse,
        )

    run_with_crash_and_retry(
        start_monitor, warehouse, read_raw_feed(spark, small_tables), "feed_quality"
    )
    assert_matches_sql(
        warehouse.table(totals.FEED_QUALITY).read(),
        streams.STREAM_QUALITY_MONITOR_SQL,
        small_tables,
    )


def test_settlement_outcomes_are_written_incrementally(warehouse):
    steps = [
        (raw_transaction("T", status="PENDING"), "OPEN"),
        (
            raw_transaction("T", status="PENDING", received_at=NOON + 2 * WEEK),
            "OVERDUE",
        ),
        (raw_transaction("T", status="FAILED", received_at=NOON + WEEK), "FAILED"),
        (raw_transaction("T", status="COMPLETED"), "FAILED"),
    ]
    for seq, (record, expected_outcome) in enumerate(steps):
        feed_stream(
            settlement.start_pending_settlement,
            warehouse,
            "raw_transactions",
            [record | {"ingest_seq": seq}],
        )
        assert collect_sorted_rows(
            warehouse.change_log(settlement.SETTLEMENTS).read(),
            "pending_seq",
            "outcome",
        ) == [(0, expected_outcome)]


def test_late_row_upserts_only_affected_daily_total(spark, warehouse):
    feed_stream(
        totals.start_daily_totals,
        warehouse,
        "stored_transactions",
        [stored("A", -10, 90), stored("A", -1, 0)],
    )
    feed_stream(
        totals.start_daily_totals,
        warehouse,
        "stored_transactions",
        [stored("B", 5000, 90)],
    )
    daily_totals_df = warehouse.change_log(totals.DAILY_TOTALS).read()
    assert collect_sorted_rows(
        daily_totals_df, "row_count", "inflow", "outflow", "flagged_rows"
    ) == [(1, 0, 1, 0), (2, 5000, 10, 1)]
    assert spark.read.parquet(warehouse.path("daily_totals")).count() == 3


def test_late_row_does_not_move_last_transaction_date_backward(warehouse):
    feed_stream(
        totals.start_account_state,
        warehouse,
        "stored_transactions",
        [stored("A", -10, 5), stored("idle", 1, 300)],
    )
    with crash_when_publishing("account_state"):
        feed_stream(
            totals.start_account_state,
            warehouse,
            "stored_transactions",
            [stored("A", 30, 50)],
        )
    feed_stream(
        totals.start_account_state,
        warehouse,
        "stored_transactions",
        [stored("A", 99, 0, status="FAILED")],
    )
    state_df = totals.read_account_state(warehouse)
    assert collect_sorted_rows(state_df, "account_id", *rfm.METRICS) == [
        ("A", 5, 2, 20.0),
        ("idle", 300, 1, 1.0),
    ]
