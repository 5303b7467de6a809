"""Tests for warehouse table constraints, column defaults and atomic writes."""

from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.domain import TRANSACTION_FIELDS
from tallyhouse.errors import ConstraintError
from tallyhouse.operators import joins, rfm
from tallyhouse.operators.constraints import TableSpec, enforce_constraints
from tallyhouse.scratch import create_small_df
from tallyhouse.sources.tables import CsvTable
from tallyhouse.sources.warehouse import CUSTOMERS, Warehouse
from tests.builders import (
    crash_when_publishing,
    build_input_df,
    profile,
    raw_profile,
    collect_sorted_rows,
    spark_settings,
    stored,
)

NUMBERS = TableSpec("numbers", {"id": "bigint"}, key=("id",))


def ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df)]


def test_table_is_created_only_if_absent(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.customers.read()
    assert [table.read().count() for table in warehouse.create_tables()] == [0, 0, 0]
    assert dict(warehouse.customers.read().dtypes) == CUSTOMERS.columns
    warehouse.customers.replace(
        build_input_df(spark, "stored_customers", [profile("A")])
    )
    assert [table.read().count() for table in warehouse.create_tables()] == [0, 1, 0]


def test_default_fills_omitted_column_but_not_explicit_null(spark, warehouse):
    transactions_df = build_input_df(
        spark,
        "stored_transactions",
        [stored("A", 9000), stored("B"), stored("C", loaded_at=None)],
    )
    defaulted_df = warehouse.transactions.append(
        transactions_df.filter("account_id < 'C'").select(*TRANSACTION_FIELDS)
    )
    explicit_null_df = warehouse.transactions.append(
        transactions_df.filter("account_id = 'C'")
    )
    ((is_flagged, loaded_at),) = set(
        collect_sorted_rows(defaulted_df, "is_flagged", "loaded_at")
    )
    assert is_flagged == 0 and loaded_at is not None
    assert collect_sorted_rows(explicit_null_df, "loaded_at") == [(None,)]


@pytest.mark.parametrize(
    ("changes", "violations"),
    [
        ({"account_id": None}, {"account_id is null": 1}),
        ({"province": None}, {"province is null": 1}),
        ({"account_type": "savings"}, {"account_type is not an allowed value": 1}),
        ({"age": 17}, {"age is out of range": 1}),
        ({"account_id": "B"}, {"key is repeated": 2}),
    ],
)
def test_constraint_violation_fails_write_and_leaves_table_unchanged(
    spark, warehouse, changes, violations
):
    warehouse.customers.replace(
        build_input_df(spark, "stored_customers", [profile("A")])
    )
    with pytest.raises(ConstraintError) as exc_info:
        warehouse.customers.replace(
            build_input_df(
                spark, "stored_customers", [profile("B"), profile("C") | changes]
            )
        )
    assert exc_info.value.violations == violations
    assert collect_sorted_rows(warehouse.customers.read(), "account_id") == [("A",)]


def test_constraints_cover_flags_scores_segments_foreign_keys_and_raw_strings(
    spark, warehouse
):
    transactions_df = build_input_df(spark, "stored_transactions", [stored("A")])
    scores_df = rfm.score_accounts(transactions_df)
    with pytest.raises(ConstraintError, match="is_flagged"):
        warehouse.transactions.append(
            transactions_df.withColumn("is_flagged", lit(2)), check_key=False
        )
    for column, value in {"m_score": 4, "rfm_total": 2, "segment": "VIP"}.items():
        with pytest.raises(ConstraintError, match=column):
            warehouse.scores.replace(scores_df.withColumn(column, lit(value)))
    with pytest.raises(ConstraintError, match="no parent"):
        warehouse.scores.replace(
            scores_df, parents=build_input_df(spark, "stored_customers", [profile("B")])
        )
    with pytest.raises(ConstraintError, match="age"):
        enforce_constraints(
            build_input_df(spark, "raw_customers", [raw_profile("A", age="41.5")]),
            CUSTOMERS,
        )
    assert not warehouse.scores.exists() and not warehouse.transactions.exists()


def test_append_rejects_existing_keys_and_insert_new_skips_them(spark, warehouse):
    table = warehouse.table(NUMBERS)
    table.append(spark.range(3))
    with pytest.raises(ConstraintError, match="stored already"):
        table.append(spark.range(2, 5))
    assert ids(table.insert_new(spark.range(2, 5))) == [3, 4]
    assert ids(table.insert_new(spark.range(2, 5))) == []
    assert ids(table.read()) == [0, 1, 2, 3, 4]


def test_rows_are_counted_during_validation(spark, warehouse):
    table = warehouse.table(NUMBERS)
    assert table.append_counting(spark.range(5), "id % 2") == {0: 3, 1: 2}
    assert table.append_counting(spark.range(0), "id") == {}
    with pytest.raises(ConstraintError, match="id is null"):
        table.append_counting(spark.range(5, 8).selectExpr("nullif(id, 6) AS id"), "id")
    assert ids(table.read()) == [0, 1, 2, 3, 4]


def test_retry_with_same_label_overwrites_previous_attempt(spark, warehouse):
    table = warehouse.table(NUMBERS)
    table.append(spark.range(1), "batch-0")
    table.append(spark.range(1, 3), "batch-1")
    assert ids(table.added_since(1)) == [1, 2]
    assert ids(table.read_or_empty(without="batch-1")) == [0]
    table.append(spark.range(2, 4), "batch-1")
    assert ids(table.read()) == [0, 2, 3]
    assert table.added_since(2) is None


def test_direct_parquet_read_excludes_crashed_rejected_and_superseded_writes(
    spark, warehouse
):
    table = warehouse.table(NUMBERS)
    table.replace(spark.range(2))
    with crash_when_publishing("numbers"):
        table.replace(spark.range(5, 7))
    with pytest.raises(ConstraintError):
        table.replace(spark.range(2).selectExpr("8 AS id"))
    assert (
        ids(table.read())
        == ids(spark.read.parquet(table.folder.path).select("id"))
        == [0, 1]
    )
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert (
        ids(table.read())
        == ids(spark.read.parquet(table.folder.path).select("id"))
        == [10, 11]
    )
    assert len(list(Path(table.folder.path).iterdir())) == 1
    assert sorted(
        ids(spark.read.parquet(path)) for path in table.folder.superseded()
    ) == [[0, 1], [5, 6], [8, 8]]


def test_batch_too_large_to_broadcast_does_not_shuffle_stored_keys(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    table = Warehouse(
        spark, str(tmp_path), initial_rows={"numbers": spark.range(100)}
    ).table(NUMBERS)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert ids(table.insert_new(spark.range(98, 103))) == [100, 101, 102]
        bucket_files = set((tmp_path / "numbers_by_id").rglob("*.parquet"))
        table.append(spark.range(103, 104), "retried")
        matched_keys_df = table.keys_for(spark.range(99, 200), ["id"])
        matched_keys_df.explain()
        stored_side_plan, batch_side_plan = capsys.readouterr().out.split(
            "Bucketed: true"
        )
        assert "Exchange" not in stored_side_plan and "Exchange" in batch_side_plan
        assert ids(matched_keys_df) == [99, 100, 101, 102, 103]
        assert bucket_files < set((tmp_path / "numbers_by_id").rglob("*.parquet"))
        assert ids(table.keys_for(spark.range(200), ["id"], without="retried")) == list(
            range(103)
        )
        table.replace(spark.range(150, 151))
        assert ids(table.keys_for(spark.range(200), ["id"])) == [150]
    assert not spark.catalog.listTables(pattern="key_buckets*")


def test_initial_rows_are_included_until_table_is_replaced(spark, tmp_path):
    table = Warehouse(
        spark, str(tmp_path), initial_rows={"numbers": spark.range(2)}
    ).table(NUMBERS)
    table.create_if_absent()
    table.insert_new(spark.range(3))
    assert ids(table.read()) == [0, 1, 2]
    table.replace(spark.range(9, 10))
    assert ids(table.read()) == [9]
    assert table.added_since(0) is None


def test_change_log_returns_latest_row_per_key(spark, warehouse):
    balances = warehouse.change_log(NUMBERS.with_columns(balance="int"))
    balances.upsert(spark.range(2).selectExpr("id", "1 AS balance"))
    balances.upsert(spark.range(1, 3).selectExpr("id", "2 AS balance"))
    balances.compact()
    balances.upsert(spark.range(2, 3).selectExpr("id", "3 AS balance"))
    assert collect_sorted_rows(balances.read()) == [(0, 1), (1, 2), (2, 3)]


# Generate strings from characters that CSV readers and writers treat specially.
EDGE_CASE_TEXT_STRATEGY = (
    st.none()
    | st.text(alphabet='a ,"\\\n\r\t#é\0\N{BYTE ORDER MARK}', max_size=5)
    | st.just("NaN")
)


@given(
    st.lists(
        st.tuples(
            EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY
        ),
        min_size=100,
    )
)
def test_csv_round_trip_preserves_text(spark, tmp_path_factory, records):
    spec = TableSpec("notes", dict.fromkeys("abc", "string"))
    notes_df = create_small_df(spark, records, spec.schema)
    assert collect_sorted_rows(
        CsvTable(spark, str(tmp_path_factory.mktemp("csv")), spec).replace(notes_df)
    ) == collect_sorted_rows(notes_df)


def test_empty_csv_table_includes_header(spark, warehouse):
    written_df = warehouse.table(NUMBERS, CsvTable).replace(spark.range(0))
    assert [
        Path(file.removeprefix("file://")).read_text()
        for file in written_df.inputFiles()
    ] == ["id\n"]
