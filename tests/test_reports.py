"""Test report boundary conditions on small synthetic datasets with hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.operators import (
    activity,
    cleaning,
    feed_health,
    history,
    rfm,
    segment_reports,
)
from tallyhouse.queries.catalog import get_all_queries, get_reference_sql
from tallyhouse.rules import Rules
from tallyhouse.scratch import create_small_df
from tallyhouse.sources import inputs
from tests.builders import (
    NOON,
    build_input_df,
    profile,
    raw_transaction,
    raw_profile,
    collect_sorted_rows,
    stored,
)
from tests.comparison import assert_matches_sql

AS_OF = date(2024, 6, 30)
MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def collect_rows_in_order(df, *columns):
    return list(map(tuple, df.select(*columns or df.columns).collect()))


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        ("A", 1, 9, 100.125, 8, "HIGH_VALUE"),
        ("B", 2, 12, 300.0, 9, "HIGH_VALUE"),
        ("no profile", 2, 10, 200.0, 9, "HIGH_VALUE"),
        ("C", 60, 2, 500.0, 5, "AT_RISK"),
        ("D", 61, 3, 10.01, 4, "AT_RISK"),
        ("E", 170, 1, 5.0, 3, "DORMANT"),
    ]
    metrics_schema = "recency_days int, frequency bigint, monetary_avg double"
    return create_small_df(
        spark,
        rows,
        f"account_id string, {metrics_schema}, rfm_total int, segment string",
    )


@pytest.fixture(scope="module")
def customers(spark):
    return build_input_df(
        spark,
        "stored_customers",
        [
            *map(profile, "ACD"),
            *(profile(account_id, province="BC") for account_id in "BE"),
        ],
    )


@pytest.fixture
def transactions(spark):
    return lambda *rows: build_input_df(spark, "stored_transactions", list(rows))


@pytest.fixture
def records(spark):
    return lambda *rows: build_input_df(spark, "raw_transactions", list(rows))


def test_segment_reports_round_half_up_and_are_sorted(scores):
    expected_summary = [
        ("HIGH_VALUE", 3, 8.67, 200.04),
        ("AT_RISK", 2, 4.5, 255.01),
        ("DORMANT", 1, 3.0, 5.0),
    ]
    assert (
        collect_rows_in_order(segment_reports.segment_summary(scores))
        == expected_summary
    )
    expected_spend = [
        ("AT_RISK", 255.01, 2.5),
        ("HIGH_VALUE", 200.04, 10.3),
        ("DORMANT", 5.0, 1.0),
    ]
    assert (
        collect_rows_in_order(segment_reports.segment_spend(scores)) == expected_spend
    )
    expected_shares = [
        ("HIGH_VALUE", 3, 50.0),
        ("AT_RISK", 2, 33.3),
        ("DORMANT", 1, 16.7),
    ]
    assert (
        collect_rows_in_order(segment_reports.segment_share(scores)) == expected_shares
    )


def test_customer_lists_require_profile_and_use_inclusive_60_day_lookback(
    scores, customers
):
    high_value_df = segment_reports.high_value_profiles(scores, customers)
    assert collect_rows_in_order(
        high_value_df, "account_id", "province", "avg_spend"
    ) == [("B", "BC", 300.0), ("A", "ON", 100.13)]
    assert collect_rows_in_order(segment_reports.at_risk_recent(scores, customers)) == [
        ("C", "Ada Example", "ON", 60, 2, 5)
    ]


def test_province_segment_counts_pivot_and_stacked_bars(scores, customers):
    expected_counts = [
        ("BC", "DORMANT", 1),
        ("BC", "HIGH_VALUE", 1),
        ("ON", "AT_RISK", 2),
        ("ON", "HIGH_VALUE", 1),
    ]
    assert (
        collect_rows_in_order(
            segment_reports.province_segment_counts(scores, customers)
        )
        == expected_counts
    )
    expected_pivot = [("BC", 1, 0, 0, 1), ("ON", 1, 0, 2, 0)]
    assert (
        collect_sorted_rows(segment_reports.province_segment_pivot(scores, customers))
        == expected_pivot
    )
    bars_df = segment_reports.build_province_segment_stack(scores, customers).filter(
        "province = 'ON'"
    )
    assert collect_sorted_rows(bars_df, "stack_order", "bar_bottom", "bar_top") == [
        (1, 0, 1),
        (2, 1, 1),
        (3, 1, 3),
        (4, 3, 3),
    ]


def test_finds_accounts_without_profile_and_unscored_customers(
    spark, transactions, customers
):
    transactions_df = transactions(
        *map(stored, "ABCXY"),
        stored("D", days_ago=3, status="FAILED"),
        stored("Z", status="PENDING"),
    )
    incoming_customers_df = build_input_df(
        spark, "raw_customers", [raw_profile("X")] * 2
    )
    unmatched_df = activity.find_accounts_without_profile(
        transactions_df, customers, incoming_customers_df
    )
    assert collect_sorted_rows(unmatched_df, "account_id", "in_next_file") == [
        ("X", True),
        ("Y", False),
    ]
    unscored = collect_sorted_rows(
        activity.unscored_customers(transactions_df, customers),
        "account_id",
        "other_rows",
        "last_attempt",
    )
    assert unscored == [("D", 1, date(2024, 6, 27)), ("E", 0, None)]


def test_cube_counts_distinct_accounts_across_months_and_flags_at_5000(
    transactions, customers
):
    transactions_df = transactions(
        stored("A", -5000),
        stored("A", "4999.99", 30),
        stored("B", 1),
        stored("no profile", 7),
    )
    totals_df = activity.activity_cube(transactions_df, customers).filter(
        "province IS NULL AND account_type IS NULL"
    )
    assert collect_sorted_rows(
        totals_df,
        "month_start",
        "row_count",
        "active_accounts",
        "net_amount",
        "flagged",
    ) == [
        (None, 3, 2, Decimal("0.99"), 1),
        (MAY, 1, 1, Decimal("4999.99"), 0),
        (JUNE, 2, 2, -4999, 1),
    ]


def test_flagged_by_segment_includes_unscored_and_unknown_accounts(
    transactions, customers
):
    transactions_df = transactions(
        stored("A", "4999.99"), stored("X", -5000, status="FAILED")
    )
    flagged_df = activity.flagged_by_segment(transactions_df, customers)
    assert collect_sorted_rows(flagged_df) == [
        ("AT_RISK", "ON", 1, 0, 0, 0),
        ("UNSCORED", "UNKNOWN", 1, 1, 1, 5000),
    ]


def test_spend_ties_share_rank_and_cumulative_percentages(transactions):
    transactions_df = transactions(
        stored("A", -50), stored("B", 20), stored("C", -20), stored("D", 10)
    )
    assert collect_sorted_rows(
        activity.spend_concentration(transactions_df),
        "account_id",
        "spend_rank",
        "accounts_pct",
        "spend_pct",
    ) == [
        ("A", 1, 25, 50),
        ("B", 2, 75, 90),
        ("C", 2, 75, 90),
        ("D", 4, 100, 100),
    ]


def test_split_amount_alert_requires_daily_total_of_5000_in_same_direction(
    transactions,
):
    amounts_by_account = {
        "exact": (-2500, -2500),
        "short": (2500, "2499.99"),
        "both ways": (3000, -3000),
        "flagged": (5000, 1),
    }
    rows = [
        stored(account_id, amount)
        for account_id, amounts in amounts_by_account.items()
        for amount in amounts
    ]
    alerts_df = activity.split_amount_alerts(
        transactions(*rows, stored("two days", 3000), stored("two days", 3000, 1))
    )
    assert collect_sorted_rows(alerts_df) == [("exact", AS_OF, "OUT", 2, 5000, 2500)]
    assert collect_sorted_rows(
        activity.duplicate_charges(transactions(*rows)), "account_id", "excess_amount"
    ) == [("exact", 2500)]


def test_lift_compares_segment_mix_with_portfolio_mix(transactions):
    transactions_df = transactions(
        stored("A", 60), stored("A", 20, merchant_category=None), stored("B", 20, 90)
    )
    mix = collect_sorted_rows(
        activity.segment_category_mix(transactions_df),
        "segment",
        "merchant_category",
        "segment_pct",
        "lift",
    )
    assert mix == [
        ("DORMANT", "FUEL", 100, 1.25),
        ("HIGH_VALUE", None, 25, 1.25),
        ("HIGH_VALUE", "FUEL", 75, 0.9375),
    ]


def test_cohort_activity_starts_at_signup_month_and_includes_inactive_months(
    spark, transactions
):
    customers_df = build_input_df(
        spark,
        "stored_customers",
        [profile(account_id, customer_since=date(2024, 5, 31)) for account_id in "AB"],
    )
    transactions_df = transactions(
        stored("A", -3), stored("A", 4), stored("B", 9, -1), stored("B", 9, 70)
    )
    cohorts_df = activity.compute_cohort_activity(
        transactions_df, customers_df, date(2024, 4, 1), JUNE
    )
    assert collect_sorted_rows(
        cohorts_df, "activity_month", "active_pct", "total_spend"
    ) == [(MAY, 0, 0), (JUNE, 50, 7)]


def test_inactivity_spell_requires_gap_over_60_days(transactions):
    transactions_df = transactions(
        stored("A", 1, 121), stored("A", 1, 60), stored("B", 1, 61), stored("B", 1, -1)
    )
    spells = collect_sorted_rows(
        activity.inactivity_spells(transactions_df, AS_OF),
        "account_id",
        "returned_on",
        "gap_days",
    )
    assert spells == [("A", MAY, 61), ("B", None, 61)]


def test_rolling_window_excludes_rows_30_days_old(transactions):
    flow_df = activity.daily_flow(
        transactions(stored("A", -1, 30), stored("A", 2, 1), stored("A", -4, 0))
    )
    daily_rows = collect_sorted_rows(
        flow_df, "transaction_date", "running_net", "rows_30d", "spend_30d"
    )
    assert [row[1:] for row in daily_rows] == [(-1, 1, 1), (1, 2, 3), (-3, 2, 6)]


def test_arrival_lags_count_valid_first_occurrences_by_utc_day(spark, records):
    midnight = NOON + timedelta(hours=12)
    raw_df = records(
        raw_transaction("A"),
        raw_transaction("A", received_at=midnight),
        raw_transaction("B", received_at=midnight),
        raw_transaction("C", amount=None),
    )
    lags_df = feed_health.compute_arrival_lags(
        raw_df, build_input_df(spark, "deliveries", [])
    )
    assert collect_sorted_rows(lags_df) == [
        ("UNKNOWN", 1, 1, 50),
        ("UNKNOWN", 2, 1, 100),
    ]


def test_reconciliation_compares_cleaned_values_and_duplicate_check_compares_raw(
    records, transactions
):
    changed_row = raw_transaction("S1", amount="-12.5", status="FAILED")
    raw_df = records(
        raw_transaction("S0", amount="-1e1"),
        changed_row,
        raw_transaction("S0"),
        raw_transaction(None),
        raw_transaction(None),
    )
    reconciled_df = feed_health.reconcile_with_stored(
        raw_df, transactions(stored("A", -10, 30), stored("A", -10, 30))
    )
    differences = collect_sorted_rows(
        reconciled_df, "transaction_id", "differing_columns", "amount_difference"
    )
    assert differences == [("S0", "", 0), ("S1", "amount,status", -2.5)]
    assert collect_sorted_rows(feed_health.conflicting_duplicates(raw_df)) == [
        (2, 1, "S0", 0, "amount", True)
    ]


def test_rejected_record_is_recovered_from_earliest_valid_duplicate(records):
    duplicates = [
        raw_transaction("T", amount=amount) for amount in (None, "x", "2", "3")
    ]
    recovered_df = feed_health.recoverable_rejects(
        records(
            *duplicates,
            raw_transaction("U"),
            raw_transaction("U"),
            raw_transaction("V", amount=None),
        )
    )
    assert collect_sorted_rows(
        recovered_df, "transaction_id", "amount", "rejected_seq", "recovered_seq"
    ) == [("T", 2, 0, 2)]


def test_refusals_skip_duplicates_and_rejects_and_unnormalized_ids_require_customer_match(
    records, customers
):
    raw_df = records(
        raw_transaction("T", account_id=" a"),
        raw_transaction("T", status="done"),
        raw_transaction("U", account_id=None, amount=None),
        raw_transaction("T", delivery_id=2, status="done", account_id="x"),
    )
    assert collect_sorted_rows(feed_health.summarize_refusal_reasons(raw_df)) == [
        (2, "invalid_status", 1, 3)
    ]
    assert collect_sorted_rows(
        feed_health.find_unnormalized_account_ids(raw_df, customers)
    ) == [(" a", "A", 1)]


def test_cleaning_and_scoring_apply_each_rule_set_independently(spark, records):
    raw_df = records(
        raw_transaction("T", transaction_date="07/01/2024", amount="100"),
        raw_transaction("U", transaction_type="FEE"),
    )
    strict_rules = Rules(
        allowed_types=("DEBIT",), month_first=True, flag_threshold=Decimal(100)
    )
    outcomes_df = cleaning.compare_cleaning_rules(raw_df, {1: Rules(), 2: strict_rules})
    assert collect_sorted_rows(outcomes_df) == [
        (1, 0, 0, 0, 2, 0, 0),
        (2, 1, 0, 0, 1, 1, 1),
    ]

    metrics_df = spark.range(5).selectExpr(
        "int(9 - id) AS recency_days", "id AS frequency", "double(id) AS monetary_avg"
    )
    quintile_config = {
        "score_bins": 5,
        "high_value_min": 12,
        "new_customer_min": 10,
        "at_risk_min": 6,
    }
    mix_df = rfm.compare_scoring_rules(
        metrics_df,
        {1: Rules(**quintile_config), 2: Rules(**quintile_config, alert_pct=39)},
    )
    at_risk = collect_sorted_rows(
        mix_df.filter("segment = 'AT_RISK'"), "rule_set_id", "pct", "avg_total", "alert"
    )
    assert at_risk == [(1, 40, 7.5, False), (2, 40, 7.5, True)]


@pytest.mark.parametrize("name", ["configured_cleaning", "configured_segments"])
def test_compares_rule_sets_across_multiple_chunks(
    spark, small_tables, monkeypatch, name
):
    monkeypatch.setattr(inputs, "RULE_SETS_PER_CHUNK", 3)
    query = get_all_queries()[name]
    assert_matches_sql(
        query(spark, small_tables), get_reference_sql(query), small_tables
    )


def test_segment_migration_and_mix_forecast(spark):
    segments_by_account = {
        "A": ("AT_RISK", "AT_RISK"),
        "B": ("AT_RISK", "DORMANT"),
        "C": (None, "AT_RISK"),
    }
    rows = [
        (day, account_id, segment)
        for account_id, segments in segments_by_account.items()
        for day, segment in zip((MAY, JUNE), segments)
        if segment
    ]
    snapshots_df = create_small_df(
        spark, rows, "as_of_date date, account_id string, segment string"
    )
    transitions = collect_sorted_rows(
        history.compute_segment_migration(snapshots_df, MAY),
        "from_segment",
        "to_segment",
        "pct",
    )
    assert transitions == [
        ("AT_RISK", "AT_RISK", 50),
        ("AT_RISK", "DORMANT", 50),
        ("UNSCORED", "AT_RISK", 100),
    ]
    forecast_df = history.forecast_segment_mix(snapshots_df, JUNE, months=2).filter(
        "expected_accounts > 0"
    )
    assert [
        expected_accounts for *_, expected_accounts in collect_sorted_rows(forecast_df)
    ] == [2, 1, 1, 2, 0.5, 2.5]


def test_backtest_uses_60_day_windows_and_counts_zero_amount_as_activity(transactions):
    rows_before = [
        stored(account_id, amount, 100 + days)
        for account_id in ("back", "gone")
        for amount, days in ((1, 0), (2, 59), (4, 60))
    ]
    rows_after = [
        stored("back", 0, 40),
        stored("gone", 8, 39),
        stored("gone", 8, 50, status="FAILED"),
        stored("new", 8, 99),
    ]
    backtest_df = history.backtest_segments(
        transactions(*rows_before, *rows_after), [AS_OF - timedelta(days=100)]
    )
    assert [row[1:] for row in collect_sorted_rows(backtest_df)] == [
        ("AT_RISK", 2, 1, 50, 6, 0, 3)
    ]
