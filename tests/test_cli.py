"""End-to-end CLI tests, from loading synthetic CSV files to querying the warehouse with SQL."""

import json

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.audit import AUDIT
from tallyhouse.sources.feeds import write_archive
from tallyhouse.streaming.totals import FEED_QUALITY
from tests.builders import (
    CUSTOMER_HEADER,
    HEADER,
    NOON,
    build_input_df,
    raw_transaction,
    collect_sorted_rows,
)


@pytest.fixture
def run(warehouse, capsys):
    """Provide a helper that runs a command against the test warehouse, checks its exit code and returns stdout."""

    def run_command(*args, exit_code=0):
        assert main([*map(str, args), "--warehouse", warehouse.root]) == exit_code
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_csv_to_reports(run, tmp_path):
    source_path, customers_path, rules_path = (
        tmp_path / name for name in ("day.csv", "customers.csv", "rules.json")
    )
    records = "T1,A,15/06/2024,-150,debit,,COMPLETED\nT2,B,2024-01-02,-5,FEE,,COMPLETED\nT3,B,,,,,\n"
    source_path.write_text(f"{HEADER}\n{records}")
    customers_path.write_text(
        f"{CUSTOMER_HEADER}\nA,Ada Example,40,ON,2020-01-15,SAVINGS\n"
    )
    rules_path.write_text(json.dumps({"flag_threshold": 100, "as_of": "2024-06-20"}))

    run("run-all", source_path, customers_path, "--rules", rules_path)
    flagged_sql = """SELECT concat_ws('/', full_name, recency_days, segment) FROM transactions
                 JOIN rfm_scores USING (account_id) JOIN customers USING (account_id) WHERE is_flagged = 1"""
    assert "Ada Example/5/NEW_CUSTOMER" in run("sql", flagged_sql)
    assert "inserted=0, total_rows=2" in run("load", source_path)
    assert "scores_without_customer=1" in run(
        "segment", customers_path, "--as-of", "2024-07-01"
    )
    assert "total=2" in run("dashboard", "--output", tmp_path / "charts")
    assert (
        run("rescore-weeks", "2024-06-20", "2024-06-30") == "2024-06-23\n2024-06-30\n"
    )
    assert run("segment-changes") == "0 accounts changed segment\n"
    assert "/lists/write=" in run("campaigns", tmp_path / "lists")
    run("customers", customers_path, "--merge")
    run("publish", tmp_path / "public")
    assert all(
        (tmp_path / "public" / name).is_dir()
        for name in ("transactions", "customers", "rfm_scores", "rejects")
    )
    assert "Ada Example" not in run("report", "high_value_profiles")
    assert "/flag_thresholds/write=" in run("model", "flag_thresholds")


def test_inbox_validates_and_loads_agency_files(run, warehouse, tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for name, amount in (("b.csv", 2), ("a.csv", 1)):
        records = (
            f"T1,A,2024-01-02,{amount},FEE,,FAILED\n{name},A,2024-01-02,5,FEE,,FAILED\n"
        )
        (inbox_dir / name).write_text(f"{HEADER}\n{records}")
    run("inbox", inbox_dir, "--strict")
    run("report", "counts_by_type", exit_code=1)
    run("inbox", inbox_dir, "--load")
    assert collect_sorted_rows(
        warehouse.transactions.read(), "transaction_id", "amount"
    ) == [("T1", 1), ("a.csv", 5), ("b.csv", 5)]


def test_row_count_drop_from_same_source_is_reported_once(run, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_load(**row_counts):
        for name, row_count in row_counts.items():
            (landing_dir / f"{name}.csv").write_text(
                HEADER + "\nT,A,2024-01-02,-5,FEE,,FAILED" * row_count
            )
        return run("load", landing_dir)

    assert ".csv" not in write_and_load(cards_01=40, web_01=20)
    second_output = write_and_load(cards_02=37, web_02=19)
    assert "cards_02.csv" in second_output and "web_02.csv" not in second_output
    assert ".csv" not in write_and_load()


def test_loading_archived_feeds_preserves_delivery_ids(spark, run, warehouse, tmp_path):
    raw_df = build_input_df(
        spark,
        "raw_transactions",
        [raw_transaction("T1", delivery_id=70), raw_transaction("T2", delivery_id=71)],
    )
    write_archive(raw_df.filter("delivery_id = 70"), str(tmp_path / "archive"))
    raw_df.write.parquet(str(tmp_path / "parquet"))
    for layout in ("archive", "parquet"):
        assert "files={'LOADED': 1}" in run(
            "load", tmp_path / layout, "--layout", layout
        )
    assert collect_sorted_rows(
        warehouse.transactions.read(), "transaction_id", "delivery_id"
    ) == [("T1", 70), ("T2", 71)]


def test_invalid_input_returns_nonzero_exit_code(run, tmp_path):
    source_path = tmp_path / "day.csv"
    run("load", source_path, exit_code=1)
    source_path.write_text(f"{HEADER}\nT1,A,2024-01-02,-5,FEE,,SETTLED\n")
    assert "'REFUSED': 1" in run("load", source_path, exit_code=1)
    reasons_sql = "SELECT outcome || '/' || refusal_reason FROM delivery_ledger JOIN delivery_refusals USING (delivery_id)"
    assert "REFUSED/invalid_status" in run("sql", reasons_sql)
    source_path.write_text(f'{HEADER}\nT1,"A\n')
    assert "'DAMAGED': 1" in run("load", source_path, "--layout", "named", exit_code=1)


def test_parquet_feeds_are_streamed_and_merged(spark, run, warehouse, tmp_path):
    for name, status in (("first", "PENDING"), ("second", "COMPLETED")):
        build_input_df(
            spark, "raw_transactions", [raw_transaction("T", status=status)]
        ).write.parquet(str(tmp_path / name))
    run("stream", "load", tmp_path / "first")
    run("backfill", tmp_path / "second", "--update-status")
    assert collect_sorted_rows(
        warehouse.transactions.read(), "transaction_id", "status"
    ) == [("T", "COMPLETED")]

    audit_rows = collect_sorted_rows(warehouse.table(AUDIT).read())
    assert run("compact").count("/audit/write=") == 2
    assert collect_sorted_rows(warehouse.table(AUDIT).read()) == audit_rows


def test_monitor_resolves_source_system_once_delivery_is_registered(
    spark, run, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    deliveries_dir = str(tmp_path / "deliveries")
    delivery = {
        "delivery_id": 1,
        "source_system": "cards",
        "file_name": "1.csv",
        "received_at": NOON,
    }
    for delivery_rows, expected in (([], ("UNKNOWN", 1)), ([delivery], ("cards", 2))):
        build_input_df(spark, "raw_transactions", [raw_transaction("T")]).write.mode(
            "append"
        ).parquet(landing_dir)
        build_input_df(spark, "deliveries", delivery_rows).write.mode("append").parquet(
            deliveries_dir
        )
        run("monitor", landing_dir, deliveries_dir)
        assert collect_sorted_rows(
            warehouse.table(FEED_QUALITY).read(), "source_system", "row_count"
        ) == [expected]


def test_lists_and_runs_builtin_queries(spark, small_tables, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "segment_summary: Each segment's size" in capsys.readouterr().out
    assert (
        main(
            ["query", "rfm_histogram", small_tables, "--output", str(tmp_path / "bars")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "bars")).count() == 7
