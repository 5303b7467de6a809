"""Tests for deduplication and the transaction and customer cleaning rules."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.operators import cleaning, dedup
from tallyhouse.operators.customers import (
    get_invalid_customers,
    validate_customers,
    get_valid_customers,
)
from tallyhouse.operators.profiling import profile_columns
from tallyhouse.rules import Rules
from tallyhouse.scratch import create_small_df
from tests.builders import (
    build_input_df,
    raw_transaction,
    raw_profile,
    collect_sorted_rows,
)


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_first_record_regardless_of_partitioning(spark, partitions):
    key_seq_pairs = [
        ("T", 9),
        ("T", 2),
        ("t", 5),
        ("T ", 6),
        (None, 8),
        (None, 3),
        ("T", 4),
    ]
    raw_df = build_input_df(
        spark,
        "raw_transactions",
        [
            raw_transaction(key, ingest_seq=seq, amount=str(seq))
            for key, seq in key_seq_pairs
        ],
    )
    raw_df = raw_df.repartition(partitions)
    for deduped_df in (
        dedup.deduplicate_by_key(raw_df),
        dedup.filter_by_positions(raw_df, dedup.get_first_positions(raw_df)),
    ):
        assert collect_sorted_rows(deduped_df, "ingest_seq") == [(2,), (3,), (5,), (6,)]
    index_deduped_df = dedup.drop_duplicate_records(
        raw_df, dedup.find_duplicate_keys(raw_df)
    )
    for deduped_df in (
        dedup.deduplicate_with_counts(raw_df),
        dedup.deduplicate_columnwise(raw_df),
        index_deduped_df,
    ):
        assert collect_sorted_rows(deduped_df, "ingest_seq", "amount", "copies") == [
            (2, "2", 3),
            (3, "3", 2),
            (5, "5", 1),
            (6, "6", 1),
        ]


def test_find_duplicate_keys_returns_only_repeated_or_known_ids(spark):
    raw_df = build_input_df(
        spark,
        "raw_transactions",
        [raw_transaction(key) for key in ("new", "twice", "twice", "old", None)],
    )
    known_ids_df = create_small_df(
        spark, [("old",), ("absent",), ("absent",), (None,)], "transaction_id string"
    )
    duplicate_keys_df = dedup.find_duplicate_keys(raw_df, is_known=known_ids_df)
    assert collect_sorted_rows(duplicate_keys_df) == [
        (None, 4, 1, True),
        ("old", 3, 1, True),
        ("twice", 1, 2, False),
    ]
    assert collect_sorted_rows(
        dedup.drop_duplicate_records(raw_df, duplicate_keys_df).filter("NOT is_known"),
        "ingest_seq",
    ) == [(0,), (1,)]


def test_deduplication_runs_before_validation(spark):
    records = [
        raw_transaction("bad-first", amount=None),
        raw_transaction("bad-first"),
        raw_transaction("good-first"),
        raw_transaction("good-first", amount=None),
    ]
    raw_df = build_input_df(spark, "raw_transactions", records)
    validated_df = cleaning.deduplicate_and_validate(raw_df)
    assert collect_sorted_rows(
        cleaning.get_clean_rows(validated_df), "transaction_id"
    ) == [("good-first",)]
    assert collect_sorted_rows(
        cleaning.get_rejected_rows(validated_df), "transaction_id"
    ) == [("bad-first",)]
    assert collect_sorted_rows(
        cleaning.get_deduplicated_rejects(raw_df)
    ) == collect_sorted_rows(cleaning.get_rejected_rows(validated_df, "ingest_seq"))


def test_quarantine_reason_is_first_failed_rule(spark):
    overrides_by_reason = {
        "invalid_transaction_type": {"transaction_type": None},
        "unparseable_date": {"transaction_date": "soon"},
        "null_amount": {"amount": "NaN"},
        "null_transaction_id": {"transaction_id": None},
        "null_account_id": {"account_id": None},
        "invalid_status": {"status": "completed"},
    }
    record, records = raw_transaction("T"), []
    for overrides in reversed(overrides_by_reason.values()):
        record = record | overrides
        records.insert(0, record)
    validated_df = cleaning.validate_records(
        build_input_df(spark, "raw_transactions", records)
    )
    assert collect_sorted_rows(
        cleaning.get_quarantined_rows(validated_df), "ingest_seq", "quarantine_reason"
    ) == list(enumerate(overrides_by_reason))
    assert (
        cleaning.get_rejected_rows(validated_df).count()
        == cleaning.get_clean_rows(validated_df).count()
        == 3
    )
    assert cleaning.get_loadable_rows(validated_df).isEmpty()


def test_large_absolute_amounts_are_flagged_but_not_rejected(spark):
    expected_flags = {"4999.99": 0, "5000.00": 1, "-5000.00": 1, "4999.995": 1, "0": 0}
    raw_df = build_input_df(
        spark,
        "raw_transactions",
        [
            raw_transaction(amount, amount=amount, status="FAILED")
            for amount in expected_flags
        ],
    )
    assert (
        dict(
            collect_sorted_rows(
                cleaning.get_clean_rows(cleaning.validate_records(raw_df)),
                "transaction_id",
                "is_flagged",
            )
        )
        == expected_flags
    )


def test_custom_rules_override_allowed_types_date_order_and_threshold(spark):
    rules = Rules.from_mapping(
        {"allowed_types": ["INTEREST"], "month_first": True, "flag_threshold": 9.99}
    )
    records = [
        raw_transaction("T1"),
        raw_transaction(
            "T2", transaction_type="interest", transaction_date="03/04/2024"
        ),
    ]
    clean_df = cleaning.get_clean_rows(
        cleaning.validate_records(
            build_input_df(spark, "raw_transactions", records), rules
        )
    )
    assert collect_sorted_rows(clean_df) == [
        (
            "T2",
            "A",
            date(2024, 3, 4),
            Decimal("-10.00"),
            "INTEREST",
            "FUEL",
            "COMPLETED",
            1,
        )
    ]


def test_invalid_rules_config_raises():
    with pytest.raises(TypeError, match="flag_treshold"):
        Rules.from_mapping({"flag_treshold": 1})
    with pytest.raises(ValueError, match="score_bins"):
        Rules(score_bins=0)


def test_profile_columns_infers_narrowest_type(spark):
    rows = [
        (None, "1", "1", "1"),
        ("NA", " -2 ", "2e3", "two"),
        ("", "null", None, None),
    ]
    profile_df = profile_columns(
        create_small_df(spark, rows, "a string, b string, c string, d string"), "abcd"
    )
    assert collect_sorted_rows(
        profile_df, "column_name", "missing_count", "numeric_count", "inferred_type"
    ) == [
        ("a", 3, 0, "empty"),
        ("b", 1, 2, "integer"),
        ("c", 1, 2, "decimal"),
        ("d", 1, 1, "text"),
    ]


def test_each_distinct_customer_row_is_valid_or_has_quarantine_reason(spark):
    records = [
        raw_profile("twice"),
        raw_profile("twice"),
        raw_profile("youngest", age="18"),
        raw_profile("disputed"),
        raw_profile("disputed", age="17"),
        raw_profile("fraction", age="41.5"),
        raw_profile("nameless", full_name=None),
        raw_profile("nowhere", province=None),
        raw_profile("undated", customer_since="2020-02-30"),
        raw_profile("lower", account_type="savings"),
        raw_profile(None),
    ]
    validated_df = validate_customers(build_input_df(spark, "raw_customers", records))
    assert collect_sorted_rows(
        get_valid_customers(validated_df), "account_id", "age"
    ) == [("twice", 40), ("youngest", 18)]
    assert collect_sorted_rows(
        get_invalid_customers(validated_df), "account_id", "quarantine_reason"
    ) == [
        (None, "null_account_id"),
        ("disputed", "conflicting_rows"),
        ("disputed", "invalid_age"),
        ("fraction", "invalid_age"),
        ("lower", "invalid_account_type"),
        ("nameless", "null_full_name"),
        ("nowhere", "null_province"),
        ("undated", "invalid_customer_since"),
    ]
