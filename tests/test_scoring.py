"""Test RFM metrics, scoring, segmentation and segment reports."""

from datetime import date

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallyhouse.errors import DataError
from tallyhouse.operators import history, rfm, segment_reports
from tallyhouse.operators.feed_health import (
    count_rows_per_delivery,
    detect_volume_drops,
)
from tallyhouse.scratch import create_small_df
from tests.builders import build_input_df, collect_sorted_rows, stored


def build_metrics_df(spark, values):
    rows = [
        (account_id, value, value, float(value))
        for account_id, value in enumerate(values)
    ]
    return create_small_df(
        spark,
        rows,
        "account_id int, recency_days int, frequency bigint, monetary_avg double",
    )


def build_scores_df(spark, totals):
    rows = [(f"A{n}", total) for n, total in enumerate(totals)]
    scores_df = create_small_df(spark, rows, "account_id string, rfm_total int")
    return scores_df.withColumns(
        {
            "segment": rfm.assign_segment(col("rfm_total"), lit(1)),
            "monetary_avg": lit(1.0),
        }
    )


def test_metrics_include_credits_and_future_dates_but_only_completed_rows(spark):
    rows = [
        stored("A", 100, 10),
        stored("A", -300, -2),
        stored("A", 7, status="FAILED"),
        stored("B", status="PENDING"),
    ]
    metrics_df = rfm.compute_account_metrics(
        build_input_df(spark, "stored_transactions", rows)
    )
    assert collect_sorted_rows(metrics_df, "account_id", *rfm.METRICS) == [
        ("A", -2, 2, 200.0)
    ]


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([1, 2, 2, 2, 3, 4], [1, 1, 1, 1, 3, 3]),
        ([1, 2, 3, 4], [1, 1, 2, 3]),
        ([1, 1, 1, 1, 2, 3], [1, 1, 1, 1, 3, 3]),
        ([7], [1]),
    ],
)
def test_equal_values_share_a_bin_and_recency_is_reversed(spark, values, bins):
    scores_df = rfm.score_metrics(build_metrics_df(spark, values))
    assert collect_sorted_rows(
        scores_df, "account_id", "r_score", "f_score", "m_score", "rfm_total"
    ) == [
        (account_id, 4 - bin_number, bin_number, bin_number, 4 + bin_number)
        for account_id, bin_number in enumerate(bins)
    ]


@given(st.lists(st.integers(1, 500), min_size=50, max_size=50, unique=True))
def test_bins_match_pandas_qcut_tertiles(spark, values):
    scores_df = rfm.score_metrics(build_metrics_df(spark, values), strict=True)
    assert collect_sorted_rows(scores_df, "account_id", "m_score") == list(
        enumerate(pd.qcut(values, 3, labels=False) + 1)
    )


def test_strict_scoring_raises_on_empty_bin(spark):
    with pytest.raises(DataError, match="3 bins"):
        rfm.score_metrics(build_metrics_df(spark, [1, 1, 1, 1, 2, 3]), strict=True)


def test_monetary_avg_does_not_accumulate_floating_point_error(spark):
    rows = [stored("A", "0.10")] + [stored("B", "0.10")] * 3 + [stored("C", "0.10")] * 7
    assert set(
        collect_sorted_rows(
            rfm.compute_account_metrics(
                build_input_df(spark, "stored_transactions", rows)
            ),
            "monetary_avg",
        )
    ) == {(0.1,)}


def test_first_matching_segment_rule_takes_precedence(spark):
    expected = [
        (1, 3, "DORMANT"),
        (2, 7, "AT_RISK"),
        (2, 8, "HIGH_VALUE"),
        (3, 5, "AT_RISK"),
        (3, 6, "NEW_CUSTOMER"),
    ]
    scores_df = create_small_df(
        spark, expected, "r_score int, rfm_total int, segment string"
    )
    assert (
        collect_sorted_rows(
            scores_df.withColumn(
                "segment", rfm.assign_segment(col("rfm_total"), col("r_score"))
            )
        )
        == expected
    )


def test_rfm_total_quartiles_are_interpolated(spark):
    summary = segment_reports.total_summary(
        build_scores_df(spark, [3, 4, 8, 9])
    ).first()
    assert tuple(summary) == pytest.approx(
        (4, 1, 6, (26 / 3) ** 0.5, 3, 3.75, 6, 8.25, 9)
    )
    assert (
        segment_reports.total_summary(build_scores_df(spark, [5])).first().std_total
        is None
    )


def test_histogram_includes_empty_bins(spark):
    histogram_df = segment_reports.total_histogram(build_scores_df(spark, [3, 3, 9]))
    assert collect_sorted_rows(histogram_df) == [
        (total, account_count, 5.0)
        for total, account_count in enumerate([2, 0, 0, 0, 0, 0, 1], start=3)
    ]


@pytest.mark.parametrize(
    ("at_risk", "others", "alert"), [(2, 3, False), (3, 2, True), (4001, 5999, True)]
)
def test_at_risk_alert_requires_unrounded_share_above_threshold(
    spark, at_risk, others, alert
):
    assert (
        segment_reports.portfolio_summary(
            build_scores_df(spark, [5] * at_risk + [9] * others)
        )
        .first()
        .alert
        is alert
    )


def test_top_accounts_breaks_ties_by_lowest_account_id(spark):
    top_accounts_df = segment_reports.top_accounts(
        build_scores_df(spark, [8, 9, 9, 9, 9, 9, 9]).repartition(4)
    )
    assert collect_sorted_rows(top_accounts_df, "place", "account_id") == [
        (rank, f"A{rank}") for rank in range(1, 6)
    ]


def test_snapshot_excludes_future_rows_and_carries_inactive_accounts_forward(spark):
    transactions_df = build_input_df(
        spark,
        "stored_transactions",
        [stored("A", 10, 14), stored("A", 30, 0), stored("B", 5, 6)],
    )
    snapshots_df = history.compute_score_snapshots(
        transactions_df, history.list_sundays(date(2024, 6, 5), date(2024, 7, 6))
    )
    assert collect_sorted_rows(
        snapshots_df, "as_of_date", "account_id", *rfm.METRICS
    ) == [
        (date(2024, 6, 16), "A", 0, 1, 10.0),
        (date(2024, 6, 23), "A", 7, 1, 10.0),
        (date(2024, 6, 30), "A", 0, 2, 20.0),
        (date(2024, 6, 30), "B", 6, 1, 5.0),
    ]


def test_high_value_drop_of_exactly_10_percent_does_not_trigger_drift_alert(spark):
    high_value_by_week = {
        date(2024, 1, 7): 100,
        date(2024, 1, 14): 90,
        date(2024, 1, 21): 80,
    }
    rows = [
        (day, "HIGH_VALUE" if n < high_value_count else "DORMANT")
        for day, high_value_count in high_value_by_week.items()
        for n in range(300)
    ]
    drift_df = history.segment_drift(
        create_small_df(spark, rows, "as_of_date date, segment string")
    )
    assert collect_sorted_rows(drift_df, "as_of_date", "drift_alert") == list(
        zip(high_value_by_week, [False, False, True], strict=True)
    )


def test_volume_drop_of_exactly_5_percent_does_not_trigger_alert(spark):
    row_counts = [100, 95, 90, 0, 10]
    records_df = create_small_df(
        spark,
        [(n,) for n, row_count in enumerate(row_counts) for _ in range(row_count)],
        "delivery_id bigint",
    )
    deliveries_df = create_small_df(
        spark,
        [(n, "cards") for n in range(5)],
        "delivery_id bigint, source_system string",
    )
    alerts = collect_sorted_rows(
        detect_volume_drops(count_rows_per_delivery(records_df, deliveries_df)),
        "delivery_id",
        "alert",
    )
    assert alerts == list(enumerate([False, False, True, True, False]))
