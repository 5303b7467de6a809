"""Tests that approximate results stay within their documented error bounds."""

import numpy as np
import pytest

from tallyhouse.domain import TRANSACTION_FIELDS
from tallyhouse.operators import cleaning, rfm, sketches
from tallyhouse.queries import estimates
from tallyhouse.queries.shared import read_raw_feed
from tests.builders import build_input_df, raw_transaction, collect_sorted_rows, stored
from tests.comparison import connect_duckdb


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def fetch_exact_rows(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_approx_cut_points_are_within_rank_error_bound(spark):
    num_accounts = 200_000
    permutation_expr = f"id * 7919 % {num_accounts}"
    metrics_df = spark.range(num_accounts, numPartitions=16).selectExpr(
        *[f"{permutation_expr} AS {name}" for name in rfm.METRICS]
    )
    for cut_points in rfm.compute_approx_cut_points(metrics_df, 3).values():
        assert (
            np.abs(
                np.array(cut_points) - [num_accounts / 3, 2 * num_accounts / 3]
            ).max()
            <= 0.001 * num_accounts
        )


def test_approx_rfm_scores_are_monotonic_and_split_near_tertiles(spark, tables):
    scores = estimates.approx_rfm_scores(spark, tables).toPandas()
    num_accounts = len(scores)
    tolerance = int(0.001 * num_accounts + 1)
    for metric, bins in zip(
        rfm.METRICS, (4 - scores.r_score, scores.f_score, scores.m_score), strict=True
    ):
        sorted_values = np.sort(scores[metric])
        for tertile in (1, 2):
            cut_point = scores[metric][bins <= tertile].max()
            rank = tertile * (num_accounts - 1) // 3
            assert (
                sorted_values[rank - tolerance]
                <= cut_point
                <= sorted_values[rank + tolerance]
            )
            assert cut_point < scores[metric][bins > tertile].min()


def test_amount_quantiles_are_observed_values_within_rank_error_bound(spark, tables):
    sql = "SELECT transaction_type, merchant_category, list(abs(amount)) FROM stored_transactions GROUP BY ALL"
    groups = {
        (transaction_type, category): sorted(amounts)
        for transaction_type, category, amounts in fetch_exact_rows(tables, sql)
    }
    for row in estimates.approx_amount_quantiles(spark, tables).collect():
        amounts = groups.pop((row.transaction_type, row.merchant_category))
        size = len(amounts)
        assert (row.row_count, row.max_amount) == (size, amounts[-1])
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            acceptable_amounts = [
                amount
                for rank, amount in enumerate(amounts, 1)
                if abs(rank - quantile * size) <= 0.001 * size + 1
            ]
            assert estimate in acceptable_amounts
    assert not groups


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    rows = [
        stored("A", amount, merchant_category=None)
        for amount in ("0.07", "0.07", "-1234567890123456.78")
    ]
    quantiles = sketches.amount_quantiles(
        build_input_df(spark, "stored_transactions", rows)
    ).first()
    assert (quantiles.p50, quantiles.p99) == (rows[0]["amount"], -rows[2]["amount"])


def test_quantiles_handle_max_decimal_amount(spark):
    max_row = stored("A", "9999999999999999.99")
    assert (
        sketches.amount_quantiles(
            build_input_df(spark, "stored_transactions", [max_row])
        )
        .first()
        .p50
        == max_row["amount"]
    )


def test_approx_active_accounts_are_within_five_percent(spark, tables):
    sql = """
        WITH completed AS (SELECT account_id, transaction_date FROM stored_transactions WHERE status = 'COMPLETED')
        SELECT day, count(*) FILTER (day = transaction_date),
               count(DISTINCT account_id) FILTER (day = transaction_date),
               count(DISTINCT account_id) FILTER (day - transaction_date < 7), count(DISTINCT account_id)
        FROM (SELECT DISTINCT transaction_date AS day FROM completed)
        JOIN completed ON day - transaction_date BETWEEN 0 AND 29 GROUP BY day ORDER BY day"""
    estimated_rows = collect_sorted_rows(
        estimates.approx_active_accounts(spark, tables)
    )
    for actual, expected in zip(
        estimated_rows, fetch_exact_rows(tables, sql), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert all(
            abs(a - b) <= max(2, 0.05 * b)
            for a, b in zip(actual[2:], expected[2:], strict=True)
        )


def test_approx_column_cardinality_is_within_five_percent(spark, tables):
    sql = f"""
        SELECT delivery_id, name, count(text), count(DISTINCT text)
        FROM raw_transactions UNPIVOT INCLUDE NULLS (text FOR name IN ({", ".join(TRANSACTION_FIELDS)}))
        GROUP BY name, ROLLUP (delivery_id) ORDER BY delivery_id NULLS FIRST, name"""
    estimated_rows = collect_sorted_rows(
        estimates.approx_column_cardinality(spark, tables)
    )
    for actual, expected in zip(
        estimated_rows, fetch_exact_rows(tables, sql), strict=True
    ):
        assert actual[:3] == expected[:3] and abs(actual[3] - expected[3]) <= max(
            5, 0.05 * expected[3]
        )


def test_cardinality_counts_empty_strings_and_ignores_nulls(spark):
    raw_df = build_input_df(
        spark, "raw_transactions", [raw_transaction("T", amount=None, status="")]
    )
    totals_df = sketches.estimate_column_cardinality(
        raw_df, ["amount", "status"]
    ).where("delivery_id IS NULL")
    assert collect_sorted_rows(totals_df) == [
        (None, "amount", 0, 0),
        (None, "status", 1, 1),
    ]


def test_reject_sample_is_uniform_per_reason_and_independent_of_partitioning(
    spark, sample_tables
):
    rejects_df = cleaning.get_deduplicated_rejects(read_raw_feed(spark, sample_tables))
    sample = collect_sorted_rows(estimates.reject_review_sample(spark, sample_tables))
    assert sample == collect_sorted_rows(
        sketches.sample_rejects(rejects_df.repartition(5))
    )
    population = collect_sorted_rows(rejects_df)
    for reason in {row[-1] for row in population}:
        eligible = [row for row in population if row[-1] == reason]
        sampled = {row[:-1] for row in sample if row[-2:] == (reason, len(eligible))}
        assert len(sampled) == 100 and sampled <= set(eligible)
        assert 25 <= len(sampled & set(eligible[: len(eligible) // 2])) <= 75


def test_reject_sample_includes_all_rows_for_rare_reasons(spark, awkward_tables):
    sample_df = estimates.reject_review_sample(spark, awkward_tables).drop(
        "reason_rows"
    )
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        cleaning.get_deduplicated_rejects(read_raw_feed(spark, awkward_tables))
    )
