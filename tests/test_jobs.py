"""Tests for batch job side outputs, crash recovery and idempotency."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from tallyhouse.errors import ConstraintError
from tallyhouse.operators import joins, rfm
from tallyhouse.plans import (
    backfill,
    customer_load,
    publishing,
    rescoring,
    segmentation,
    transaction_etl,
)
from tallyhouse.plans.account_totals import refresh_totals
from tallyhouse.plans.audit import AUDIT, read_run_audit
from tallyhouse.plans.campaigns import export_campaign_lists
from tallyhouse.plans.dashboard import read_dashboard, run_dashboard
from tallyhouse.plans.end_to_end import DASHBOARD_FOLDER, run_all
from tallyhouse.plans.transaction_etl import run_transaction_etl
from tallyhouse.sources.feeds import ArchiveFeed, FileFeed, TableFeed, write_archive
from tallyhouse.sources.tables import CsvTable
from tests.builders import (
    CUSTOMER_HEADER,
    HEADER,
    crash_when_publishing,
    build_input_df,
    profile,
    raw_transaction,
    raw_profile,
    collect_sorted_rows,
    stored,
)

BACKLOG = [
    raw_transaction("T1"),
    raw_transaction("T1"),
    raw_transaction("T2", amount=None),
    raw_transaction("T3", delivery_id=2),
    raw_transaction("T4", delivery_id=2, status="SETTLED"),
    raw_transaction("T1", delivery_id=4, amount="99", status="REVERSED"),
    raw_transaction("T2", delivery_id=4, amount="7000", account_id="B"),
    raw_transaction("T3", delivery_id=4, transaction_type="fee"),
]


@pytest.fixture
def records(spark):
    return build_input_df(spark, "raw_transactions", BACKLOG)


@pytest.fixture
def feed(spark, records):
    return TableFeed(records, spark.range(3, 4).toDF("delivery_id"))


@pytest.fixture
def stocked(spark, warehouse):
    """Return a seeded warehouse: A is dormant, B and C are at risk, and D is high value but has no profile."""
    history = [
        stored("A", 5, 20),
        stored("B", 50, 15),
        stored("C", 5, 10),
        *[stored("D", 900, 1)] * 3,
    ]
    initial_rows = {
        "transactions": build_input_df(spark, "stored_transactions", history),
        "customers": build_input_df(
            spark,
            "stored_customers",
            [profile("A"), profile("B"), profile("C", province="QC")],
        ),
    }
    return replace(warehouse, initial_rows=initial_rows)


@pytest.fixture
def customer_file(tmp_path):
    path = tmp_path / "customers.csv"
    path.write_text(
        f"{CUSTOMER_HEADER}\nA,Ada,40,ON,2020-01-15,SAVINGS\nD,Di,41,BC,2021-02-03,BUSINESS\nE,Ed,9,,,\n"
    )
    return str(path)


def assert_backlog_is_loaded(warehouse):
    count_columns = (
        "rows_read",
        "duplicates",
        "rejected",
        "clean",
        "flagged",
        "unloadable",
        "inserted",
    )
    assert collect_sorted_rows(
        warehouse.table(transaction_etl.LEDGER).read(),
        "delivery_id",
        "outcome",
        *count_columns,
    ) == [
        (1, "LOADED", 3, 1, 1, 1, 0, 0, 1),
        (2, "REFUSED", 2, 0, 0, 2, 0, 1, 0),
        (3, "EMPTY", 0, 0, 0, 0, 0, 0, 0),
        (4, "LOADED", 3, 0, 0, 3, 1, 0, 2),
    ]
    assert collect_sorted_rows(
        warehouse.transactions.read(), "transaction_id", "delivery_id"
    ) == [("T1", 1), ("T2", 4), ("T3", 4)]
    rejects_df = warehouse.table(transaction_etl.REJECTS, CsvTable).read()
    assert collect_sorted_rows(
        rejects_df, "delivery_id", "transaction_id", "rejection_reason"
    ) == [(1, "T2", "null_amount")]
    refusals_df = warehouse.table(transaction_etl.REFUSALS, CsvTable).read()
    assert collect_sorted_rows(
        refusals_df, "delivery_id", "status", "refusal_reason"
    ) == [(2, "SETTLED", "invalid_status")]
    profiles_df = (
        warehouse.table(transaction_etl.PROFILES)
        .read()
        .filter("column_name = 'amount'")
    )
    assert collect_sorted_rows(profiles_df, "delivery_id", "missing_count") == [
        (1, 1),
        (2, 0),
        (4, 0),
    ]


def test_etl_verifies_table_and_skips_processed_files(feed, warehouse):
    report = run_transaction_etl(feed, warehouse)
    assert report.files == {"LOADED": 2, "REFUSED": 1, "EMPTY": 1}
    assert (report.inserted, report.flagged_rows, report.rows_by_type) == (
        3,
        1,
        {"DEBIT": 2, "FEE": 1},
    )
    rows_before = collect_sorted_rows(warehouse.transactions.read())
    rerun_report = run_transaction_etl(feed, warehouse)
    assert (rerun_report.files, rerun_report.inserted, rerun_report.total_rows) == (
        {},
        0,
        3,
    )
    assert collect_sorted_rows(warehouse.transactions.read()) == rows_before
    assert_backlog_is_loaded(warehouse)


@pytest.mark.parametrize(
    "table", ["delivery_rejects", "transactions", "delivery_ledger"]
)
def test_etl_resumes_after_crash_with_different_batch_size(feed, warehouse, table):
    warehouse.transactions.create_if_absent()
    with crash_when_publishing(table):
        run_transaction_etl(feed, warehouse, run_id="doomed")
    assert collect_sorted_rows(
        read_run_audit(warehouse, "doomed"), "stage", "metric"
    ) == [("transaction_etl", "failed")]
    run_transaction_etl(feed, warehouse, files_per_step=3)
    assert_backlog_is_loaded(warehouse)


def test_ledger_excludes_rows_inserted_by_other_jobs(feed, records, warehouse):
    backfill.append_feed(records, warehouse)
    assert run_transaction_etl(feed, warehouse).inserted == 1
    ledger_df = warehouse.table(transaction_etl.LEDGER).read()
    assert collect_sorted_rows(ledger_df, "delivery_id", "inserted") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
    ]


def test_file_is_loaded_when_table_feed_already_used_its_delivery_id(
    feed, warehouse, tmp_path
):
    (tmp_path / "day.csv").write_text(f"{HEADER}\nT9,A,2024-01-02,-5,FEE,,FAILED\n")
    run_transaction_etl(feed, warehouse)
    assert (
        run_transaction_etl(
            FileFeed(str(tmp_path / "day.csv"), warehouse), warehouse
        ).inserted
        == 1
    )
    assert warehouse.table(transaction_etl.REJECTS, CsvTable).read().count() == 1


def test_archive_feed_scans_only_files_for_requested_deliveries(spark, tmp_path):
    write_archive(
        build_input_df(
            spark,
            "raw_transactions",
            [raw_transaction("T1"), raw_transaction("T2", delivery_id=5000)],
        ),
        str(tmp_path / "archive"),
    )
    archive = ArchiveFeed(spark, str(tmp_path / "archive"))
    assert collect_sorted_rows(archive.deliveries()) == [(1,), (5000,)]
    file_sets = [
        set(df.inputFiles())
        for df in (archive.deliveries(), archive.read([1]), archive.read([5000]))
    ]
    assert sum(map(len, file_sets)) == len(set.union(*file_sets))


def test_task_retries_do_not_change_results(records, warehouse):
    @udf("boolean")
    def fail_first_attempt(ingest_seq):
        if ingest_seq == len(BACKLOG) - 1 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return True

    flaky_df = records.coalesce(2).filter(fail_first_attempt("ingest_seq"))
    run_transaction_etl(
        TableFeed(flaky_df, warehouse.spark.range(3, 4).toDF("delivery_id")), warehouse
    )
    assert_backlog_is_loaded(warehouse)
    assert backfill.append_feed(flaky_df, warehouse)["already_stored"] == 2


def test_backfill_quarantines_invalid_rows_and_is_idempotent(records, stocked):
    first_metrics = backfill.append_feed(records, stocked)
    rows_before = collect_sorted_rows(stocked.transactions.read())
    second_metrics = backfill.append_feed(records, stocked)
    assert first_metrics == {
        "unloadable": 1,
        "already_stored": 0,
        "inserted": 2,
        "total_rows": 8,
    }
    assert second_metrics == {
        "unloadable": 1,
        "already_stored": 2,
        "inserted": 0,
        "total_rows": 8,
    }
    assert collect_sorted_rows(stocked.transactions.read()) == rows_before
    quarantined_rows = collect_sorted_rows(
        stocked.table(backfill.QUARANTINE).read(), "transaction_id", "quarantine_reason"
    )
    assert quarantined_rows == [("T2", "null_amount"), ("T4", "invalid_status")]
    assert collect_sorted_rows(
        stocked.table(AUDIT).read().groupBy("run_id").count(), "count"
    ) == [(11,), (11,)]


def test_backfills_append_to_quarantine_without_duplicates(spark, records, warehouse):
    next_batch_df = build_input_df(
        spark, "raw_transactions", [raw_transaction(None), raw_transaction("T8")]
    )
    backfill.append_feed(records, warehouse)
    backfill.append_feed(next_batch_df, warehouse)
    backfill.upsert_statuses(next_batch_df, warehouse)
    assert collect_sorted_rows(
        warehouse.table(backfill.QUARANTINE).read(), "transaction_id"
    ) == [(None,), ("T2",), ("T4",)]


def test_run_without_rejects_clears_rejects_file(spark, records, warehouse):
    assert backfill.write_rejects(records, warehouse).count() == 1
    backfill.write_rejects(records.filter("amount IS NOT NULL"), warehouse)
    assert warehouse.table(backfill.REJECTS, CsvTable).read().isEmpty()
    assert spark.read.csv(warehouse.path("rejects"), header=True).isEmpty()


def test_status_upsert_rewrites_only_changed_month_partitions(spark, warehouse):
    def get_files_by_month():
        return {
            file.parent.name[-5:-3]: file
            for file in Path(warehouse.path("transactions")).rglob("*.parquet")
        }

    history = [stored("A", days_ago=days, status="PENDING") for days in (0, 40, 41, 70)]
    warehouse.transactions.append(
        build_input_df(spark, "stored_transactions", history).coalesce(1)
    )
    files_before = get_files_by_month()
    redelivered = [
        raw_transaction("S1", transaction_date="2024-06-01"),
        raw_transaction("S3", status="PENDING"),
    ]
    merged_df = backfill.upsert_statuses(
        build_input_df(spark, "raw_transactions", redelivered), warehouse
    )
    assert {
        month
        for month, file in get_files_by_month().items()
        if file != files_before[month]
    } == {"05"}
    assert collect_sorted_rows(
        merged_df.filter("merge_action <> 'UNCHANGED'"), "transaction_id"
    ) == [("S1",)]
    expected = [
        ("S0", "PENDING"),
        ("S1", "COMPLETED"),
        ("S2", "PENDING"),
        ("S3", "PENDING"),
    ]
    for df in (
        merged_df,
        warehouse.transactions.read(),
        spark.read.parquet(warehouse.path("transactions")),
    ):
        assert collect_sorted_rows(df, "transaction_id", "status") == expected


def test_status_upsert_recovers_from_crash_and_is_idempotent(records, stocked):
    with crash_when_publishing("transactions"):
        backfill.upsert_statuses(records, stocked)
    assert stocked.transactions.read().count() == 6
    merged_df = backfill.upsert_statuses(records, stocked)
    assert collect_sorted_rows(
        merged_df.filter("transaction_id = 'T1'"), "amount", "status"
    ) == [(-10, "REVERSED")]
    version = stocked.transactions.folder.version()
    backfill.upsert_statuses(records, stocked, run_id="again")
    assert stocked.transactions.folder.version() == version
    assert collect_sorted_rows(stocked.transactions.read()) == collect_sorted_rows(
        merged_df.drop("merge_action")
    )
    assert collect_sorted_rows(
        read_run_audit(stocked, "again").filter("value > 0"), "metric", "value"
    ) == [("unchanged", 9)]


def test_customer_upsert_keeps_accounts_that_full_replace_drops(spark, stocked):
    customers_df = build_input_df(
        spark,
        "raw_customers",
        [raw_profile("A", age="41"), raw_profile("B", age="x"), raw_profile("N")],
    )
    actions = dict(
        collect_sorted_rows(
            customer_load.upsert_customers(customers_df, stocked),
            "account_id",
            "merge_action",
        )
    )
    assert actions == {"A": "UPDATED", "B": "KEPT", "C": "KEPT", "N": "INSERTED"}
    assert set(
        collect_sorted_rows(
            customer_load.upsert_customers(customers_df, stocked), "merge_action"
        )
    ) == {("KEPT",), ("UNCHANGED",)}
    assert collect_sorted_rows(
        customer_load.replace_customers(customers_df, stocked), "account_id"
    ) == [("A",), ("N",)]
    assert collect_sorted_rows(
        stocked.table(customer_load.QUARANTINE).read(), "account_id", "age"
    ) == [("B", "x")]


def test_segmentation_reports_before_and_after_writing(stocked, customer_file):
    report = segmentation.run_segmentation(
        customer_file, stocked, as_of=date(2024, 7, 10)
    )
    assert report.preview.segment_counts == {
        "AT_RISK": 2,
        "DORMANT": 1,
        "HIGH_VALUE": 1,
    }
    assert report.average_scores == {"AT_RISK": 5.0, "DORMANT": 3.0, "HIGH_VALUE": 9.0}
    assert (
        report.preview.total_summary["dormant_accounts"]
        == report.high_value_customers
        == 1
    )
    assert [account["account_id"] for account in report.preview.top_accounts] == [
        "D",
        "B",
        "C",
        "A",
    ]
    assert collect_sorted_rows(
        stocked.table(segmentation.ORPHANS).read(), "account_id"
    ) == [("B",), ("C",)]

    with pytest.raises(ConstraintError, match="no parent"):
        segmentation.run_segmentation(customer_file, stocked, require_profiles=True)
    assert collect_sorted_rows(stocked.scores.read(), "recency_days") == [
        (11,),
        (20,),
        (25,),
        (30,),
    ]


def test_dashboard_logs_alert_and_replaces_datasets_atomically(stocked, caplog):
    output_dir = stocked.path(DASHBOARD_FOLDER)
    scores_df = segmentation.refresh_scores(stocked)
    assert run_dashboard(stocked.scores, stocked.customers, output_dir).alert
    assert "50.0% of accounts are AT_RISK" in caplog.text

    def get_row_counts():
        return {
            name: df.count()
            for name, df in read_dashboard(stocked.spark, output_dir).items()
        }

    stocked.scores.replace(scores_df.filter("account_id = 'A'"))
    with crash_when_publishing(DASHBOARD_FOLDER):
        run_dashboard(stocked.scores, stocked.customers, output_dir)
    assert get_row_counts() == {
        "segments": 3,
        "spend": 3,
        "scatter": 4,
        "province": 3,
        "histogram": 7,
        "summary": 1,
    }
    assert not run_dashboard(stocked.scores, stocked.customers, output_dir).alert
    assert get_row_counts() == {
        "segments": 1,
        "spend": 1,
        "scatter": 1,
        "province": 1,
        "histogram": 7,
        "summary": 1,
    }
    assert stocked.spark.read.parquet(f"{output_dir}/*/scatter").count() == 1


def test_failed_job_blocks_downstream_jobs_and_rerun_completes(
    feed, warehouse, customer_file
):
    with pytest.raises(FileNotFoundError):
        run_all(feed, f"{customer_file}.absent", warehouse)
    assert (
        not warehouse.scores.exists()
        and not Path(warehouse.path(DASHBOARD_FOLDER)).exists()
    )
    run_id = run_all(feed, customer_file, warehouse)
    assert_backlog_is_loaded(warehouse)
    audit_rows = collect_sorted_rows(
        read_run_audit(warehouse, run_id), "stage", "metric", "value"
    )
    assert {
        ("verify", "total_rows", 3),
        ("score", "accounts_scored", 2),
        ("dashboard", "accounts", 2),
    } <= set(audit_rows)


def test_weekly_rescoring_resumes_and_overwrites_individual_snapshots(spark, stocked):
    weeks = [date(2024, 6, 16), date(2024, 6, 23), date(2024, 6, 30)]
    assert rescoring.rescore_weeks(stocked, weeks[1], weeks[1]) == [weeks[1]]
    with crash_when_publishing("score_history"):
        rescoring.rescore_weeks(stocked, weeks[0], weeks[2])
    assert rescoring.rescore_weeks(stocked, weeks[0], weeks[2]) == [weeks[0], weeks[2]]

    stocked.transactions.append(
        build_input_df(
            spark, "stored_transactions", [stored("late", 1, 99, transaction_id="L")]
        )
    )
    rescoring.rescore_weeks(stocked, weeks[2], weeks[2], redo=True)
    counts_df = rescoring.score_history(stocked).read().groupBy("as_of_date").count()
    assert collect_sorted_rows(counts_df) == list(zip(weeks, [2, 3, 5], strict=True))


def test_incremental_totals_match_full_recompute_after_crashes_reruns_and_upserts(
    spark, records, stocked
):
    def assert_matches_recompute(totals_df):
        assert collect_sorted_rows(
            totals_df.drop("merge_action")
        ) == collect_sorted_rows(rfm.account_totals(stocked.transactions.read()))

    refresh_totals(stocked)
    backfill.append_feed(records, stocked)
    with crash_when_publishing("account_totals"):
        refresh_totals(stocked)
    backfill.append_feed(records, stocked)
    merged_df = refresh_totals(stocked)
    assert collect_sorted_rows(
        merged_df.filter("merge_action <> 'UNCHANGED'"), "account_id", "merge_action"
    ) == [("A", "UPDATED")]
    assert_matches_recompute(merged_df)
    assert_matches_recompute(refresh_totals(stocked))
    backfill.upsert_statuses(
        build_input_df(
            spark, "raw_transactions", [raw_transaction("S1", status="REVERSED")]
        ),
        stocked,
    )
    assert_matches_recompute(refresh_totals(stocked))


def test_status_upsert_updates_only_affected_account_totals(spark, warehouse):
    def assert_totals(**expected_actions):
        totals_df = refresh_totals(warehouse)
        assert collect_sorted_rows(
            totals_df.drop("merge_action")
        ) == collect_sorted_rows(rfm.account_totals(warehouse.transactions.read()))
        assert (
            dict(collect_sorted_rows(totals_df, "account_id", "merge_action"))
            == expected_actions
        )

    history = [
        stored("A"),
        stored("A", days_ago=70),
        stored("B"),
        stored("C", status="PENDING"),
        stored("D"),
    ]
    warehouse.transactions.append(build_input_df(spark, "stored_transactions", history))
    refresh_totals(warehouse)
    warehouse.transactions.append(
        build_input_df(
            spark, "stored_transactions", [stored("E", transaction_id="uncounted")]
        )
    )
    redelivered = [
        raw_transaction("S0", status="REVERSED"),
        raw_transaction("S2", status="FAILED"),
        raw_transaction("S3"),
        raw_transaction("new", account_id="E"),
    ]
    backfill.upsert_statuses(
        build_input_df(spark, "raw_transactions", redelivered), warehouse
    )
    assert_totals(A="UPDATED", C="INSERTED", D="UNCHANGED", E="UPDATED")
    with crash_when_publishing("account_totals"):
        backfill.upsert_statuses(
            build_input_df(
                spark, "raw_transactions", [raw_transaction("S4", status="REVERSED")]
            ),
            warehouse,
        )
    assert_totals(A="INSERTED", C="INSERTED", E="INSERTED")


def test_status_upsert_appends_only_new_ids_to_key_buckets(
    spark, warehouse, monkeypatch
):
    def get_existing_ids():
        batch_df = build_input_df(
            spark,
            "raw_transactions",
            [
                raw_transaction(txn_id)
                for txn_id in ("S0", "S1", "late", "new", "unknown")
            ],
        )
        return [
            txn_id
            for (txn_id,) in collect_sorted_rows(
                warehouse.transactions.keys_for(batch_df, ["transaction_id"])
            )
        ]

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    buckets_dir = Path(warehouse.path("transactions_by_transaction_id"))
    warehouse.transactions.append(
        build_input_df(spark, "stored_transactions", [stored("A"), stored("B")])
    )
    warehouse.transactions.append(
        build_input_df(
            spark, "stored_transactions", [stored("C", transaction_id="late")]
        )
    )
    files_before = set(buckets_dir.rglob("*.parquet"))
    backfill.upsert_statuses(
        build_input_df(
            spark,
            "raw_transactions",
            [raw_transaction("S0", status="REVERSED"), raw_transaction("new")],
        ),
        warehouse,
    )
    assert get_existing_ids() == ["S0", "S1", "late", "new"]
    assert files_before and files_before < set(buckets_dir.rglob("*.parquet"))


def test_segment_change_is_published_exactly_once_after_crash(spark, stocked):
    segmentation.refresh_scores(stocked)
    stocked.transactions.append(
        build_input_df(
            spark, "stored_transactions", [stored("C", 5, 10, transaction_id="N")]
        )
    )
    with crash_when_publishing("rfm_scores"):
        rescoring.publish_segment_changes(stocked)
    rescoring.publish_segment_changes(stocked)
    assert rescoring.publish_segment_changes(stocked).isEmpty()
    changes_df = stocked.table(rescoring.SEGMENT_CHANGES).read().drop("changed_at")
    assert collect_sorted_rows(changes_df) == [
        ("C", "AT_RISK", "NEW_CUSTOMER", 5, 6, 1)
    ]


def test_campaign_export_removes_stale_partitions(spark, stocked, tmp_path):
    output_dir = tmp_path / "export"

    def export_and_list_partitions():
        export_campaign_lists(stocked, str(output_dir))
        return sorted(
            {"/".join(file.parts[-3:-1]) for file in output_dir.rglob("*.csv")}
        )

    assert len(export_and_list_partitions()) == 3
    stocked.customers.replace(stocked.customers.read().filter("province = 'QC'"))
    assert export_and_list_partitions() == ["for_campaign=RE_ENGAGE/in_province=QC"]
    assert collect_sorted_rows(
        spark.read.csv(str(output_dir), header=True), "account_id"
    ) == [("C",)]


def test_published_tables_contain_only_last_successful_run(
    spark, records, stocked, tmp_path
):
    output_dir = tmp_path / "published"

    def summarize_output():
        tables = [
            pq.read_table(output_dir / name)
            for name in ("transactions", "customers", "rfm_scores")
        ]
        rejects_df = spark.read.csv(str(output_dir / "rejects"), header=True)
        return [
            "".join(sorted(table["account_id"].to_pylist())) for table in tables
        ], rejects_df.count()

    publishing.publish_tables(stocked, str(output_dir))
    assert summarize_output() == (["ABCDDD", "ABC", "ABCD"], 0)
    (output_dir / "customers" / "_owner.txt").write_text("reporting team")
    customers_df = build_input_df(
        spark,
        "raw_customers",
        [raw_profile("A"), raw_profile("B", age="9"), raw_profile("N")],
    )
    for _ in range(2):
        publishing.load_and_publish(records, customers_df, stocked, str(output_dir))
        assert summarize_output() == (["AAABCDDD", "AN", "ABCD"], 1)

    null_account_rows = {
        "transactions": build_input_df(spark, "stored_transactions", [stored(None)])
    }
    invalid_warehouse = replace(
        stocked, root=str(tmp_path / "faulty"), initial_rows=null_account_rows
    )
    with pytest.raises(ConstraintError):
        publishing.load_and_publish(
            records, customers_df, invalid_warehouse, str(output_dir)
        )
    assert (
        summarize_output() == (["AAABCDDD", "AN", "ABCD"], 1)
        and (output_dir / "customers" / "_owner.txt").exists()
    )
