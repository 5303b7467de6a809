"""Point-in-time RFM score snapshots and the segment transitions between them."""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from tallyhouse.domain import SEGMENTS
from tallyhouse.functions.numbers import (
    exceeds_share,
    mean_amount,
    money_total,
    percent,
)
from tallyhouse.operators import rfm
from tallyhouse.operators.quantiles import (
    get_cut_positions,
    get_cut_points,
    compute_order_statistics,
)
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.scratch import materialize, create_small_df

_SUNDAY = 6


def list_sundays(start_date: date, end_date: date) -> list[date]:
    """Return every Sunday from ``start_date`` to ``end_date``, inclusive."""
    return [
        day for day in _list_dates(start_date, end_date) if day.weekday() == _SUNDAY
    ]


def list_month_ends(start_date: date, end_date: date) -> list[date]:
    """Return every month-end date from ``start_date`` to ``end_date``, inclusive."""
    return [
        day
        for day in _list_dates(start_date, end_date)
        if (day + timedelta(days=1)).day == 1
    ]


def _list_dates(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def compute_score_snapshots(
    transactions: DataFrame, dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score accounts as of each date, using the transactions up to that date and that date's cut points.

    Transactions are scanned once for all ``dates``, and all cut points are computed in the same passes.
    """
    if not dates:
        raise ValueError("at least one day is needed")
    dates = sorted(set(dates))
    metrics = (
        materialize(_compute_running_total_intervals(transactions, dates))
        .withColumn("period", explode(sequence("first_period", "last_period")))
        .withColumn("as_of_date", lit(dates)[col("period")])
        .withColumn("recency_days", datediff("as_of_date", "last_date"))
    )
    bins = rules.score_bins
    stats = compute_order_statistics(
        metrics, rfm.METRICS, lambda size: get_cut_positions(size, bins), group="period"
    )
    cuts_by_period = create_small_df(
        transactions.sparkSession,
        [
            (
                period,
                *[
                    get_cut_points(stats[period, metric], bins)
                    for metric in rfm.METRICS
                ],
            )
            for period in {period for period, _ in stats}
        ],
        ", ".join(
            ["period int", *[f"{metric}_cuts array<double>" for metric in rfm.METRICS]]
        ),
    )
    cuts = {
        metric: [col(f"{metric}_cuts")[index] for index in range(bins - 1)]
        for metric in rfm.METRICS
    }
    scored_df = metrics.join(broadcast(cuts_by_period), "period").withColumns(
        rfm.build_score_columns(cuts, rules)
    )
    return scored_df.select("as_of_date", *rfm.SCORE_COLUMNS)


def _compute_running_total_intervals(
    transactions: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return each account's running totals, with one row per interval of ``dates`` in which they are constant."""
    period = coalesce(
        *[
            when(col("transaction_date") <= day, index)
            for index, day in enumerate(dates)
        ]
    )
    period_totals = (
        rfm.filter_completed(transactions)
        .filter(col("transaction_date") <= dates[-1])
        .groupBy("account_id", period.alias("first_period"))
        .agg(*rfm.activity_total_aggs())
    )
    # The aggregation leaves at most one row per account and snapshot date, so busy accounts cannot skew the window.
    account_window = Window.partitionBy("account_id").orderBy("first_period")
    frequency = F.sum("frequency").over(account_window)
    return period_totals.select(
        "account_id",
        "first_period",
        (lead("first_period", default=len(dates)).over(account_window) - 1).alias(
            "last_period"
        ),
        "last_date",
        mean_amount(
            money_total(F.sum("total_spend").over(account_window)), frequency
        ).alias("monetary_avg"),
        frequency.alias("frequency"),
    )


def segment_drift(
    snapshots: DataFrame, rules: Rules = DEFAULT_RULES, max_drop_pct: int = 10
) -> DataFrame:
    """Return the high-value and at-risk shares of each snapshot, with an alert flag for each share.

    ``drift_alert`` is true when the high-value share has dropped by more than ``max_drop_pct`` percent relative to
    the previous snapshot.
    """
    counts = snapshots.groupBy("as_of_date").agg(
        expr("count(*) AS accounts"),
        expr("count_if(segment = 'HIGH_VALUE') AS high_value"),
        expr("count_if(segment = 'AT_RISK') AS at_risk"),
    )
    date_window = Window.orderBy("as_of_date")
    accounts, high_value, at_risk = (
        col(name) for name in ("accounts", "high_value", "at_risk")
    )
    at_risk_pct = percent(at_risk, accounts)
    # Compare the shares by cross-multiplying. Use decimals because billions of accounts would overflow a long.
    current_scaled = high_value.cast("decimal(14,0)") * lag(accounts).over(date_window)
    previous_scaled = lag(high_value).over(date_window).cast("decimal(14,0)") * accounts
    return counts.select(
        "as_of_date",
        "accounts",
        percent(high_value, accounts).alias("high_value_pct"),
        at_risk_pct.alias("at_risk_pct"),
        (at_risk_pct - lag(at_risk_pct).over(date_window)).alias("at_risk_change"),
        coalesce(
            current_scaled * 100 < previous_scaled * (100 - max_drop_pct), lit(False)
        ).alias("drift_alert"),
        exceeds_share(at_risk, accounts, rules.alert_pct).alias("at_risk_alert"),
    )


def _count_segment_transitions(snapshots: DataFrame) -> DataFrame:
    previous = lag("segment", default="UNSCORED").over(
        Window.partitionBy("account_id").orderBy("as_of_date")
    )
    transitions = snapshots.select(
        "as_of_date", previous.alias("from_segment"), col("segment").alias("to_segment")
    )
    return transitions.groupBy(*transitions.columns).agg(count("*").alias("accounts"))


def compute_segment_migration(snapshots: DataFrame, first_date: date) -> DataFrame:
    """Count accounts by source and target segment for each snapshot after ``first_date``."""
    from_segment_total = F.sum("accounts").over(
        Window.partitionBy("as_of_date", "from_segment")
    )
    transitions = _count_segment_transitions(snapshots).filter(
        col("as_of_date") > first_date
    )
    return transitions.withColumn("pct", percent(col("accounts"), from_segment_total))


def forecast_segment_mix(
    snapshots: DataFrame, last_date: date, months: int = 12
) -> DataFrame:
    """Forecast the segment mix from ``last_date`` with a Markov chain fitted to the monthly snapshots."""
    transition_totals = (
        _count_segment_transitions(snapshots)
        .groupBy("from_segment", "to_segment")
        .agg(
            F.sum("accounts"),
            F.sum(when(col("as_of_date") == last_date, col("accounts")).otherwise(0)),
        )
    )
    transition_counts = np.zeros((len(SEGMENTS), len(SEGMENTS)))
    mix = np.zeros(len(SEGMENTS))
    # Safe to collect: there is only one row per pair of segments.
    for (
        from_segment,
        to_segment,
        total_count,
        latest_count,
    ) in transition_totals.collect():
        mix[SEGMENTS.index(to_segment)] += latest_count
        if from_segment in SEGMENTS:
            transition_counts[
                SEGMENTS.index(from_segment), SEGMENTS.index(to_segment)
            ] = total_count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    forecast = [
        (month, segment, float(expected))
        for month in range(months + 1)
        for segment, expected in zip(
            SEGMENTS,
            mix @ np.linalg.matrix_power(transition_matrix, month),
            strict=True,
        )
    ]
    return create_small_df(
        snapshots.sparkSession,
        forecast,
        "months_ahead int, segment string, expected_accounts double",
    )


def backtest_segments(
    transactions: DataFrame,
    dates: Sequence[date],
    horizon_days: int = 60,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Measure how well the segments on past ``dates`` predicted account inactivity and lost spend.

    An account is inactive (counted in ``silent_accounts``) if it has no completed transaction in the ``horizon_days``
    after the snapshot date. ``spend_after`` covers that period, and ``spend_before`` covers an equally long period
    ending on the snapshot date. ``lost_spend`` is the part of ``spend_before`` from inactive accounts.
    """
    offset = datediff("transaction_date", "as_of_date")
    abs_amount = F.abs("amount")
    spend_df = (
        rfm.filter_completed(transactions)
        .withColumn("as_of_date", explode(lit(sorted(set(dates)))))
        .filter(offset.between(1 - horizon_days, horizon_days))
        .groupBy("as_of_date", "account_id")
        .agg(
            F.sum(when(offset <= 0, abs_amount)).alias("before"),
            F.sum(when(offset > 0, abs_amount)).alias("after"),
        )
    )
    is_inactive = isnull("after")
    accounts = compute_score_snapshots(transactions, dates, rules).join(
        spend_df, ["as_of_date", "account_id"], "left"
    )
    return accounts.groupBy("as_of_date", "segment").agg(
        count("*").alias("accounts"),
        count_if(is_inactive).alias("silent_accounts"),
        percent(count_if(is_inactive), count("*")).alias("silent_pct"),
        money_total(F.sum("before")).alias("spend_before"),
        money_total(F.sum("after")).alias("spend_after"),
        money_total(F.sum(when(is_inactive, col("before")))).alias("lost_spend"),
    )


def find_segment_changes(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return accounts that are newly scored or changed segment. ``new_rows`` is 0 if only the cut points changed."""
    joined_df = new_scores.alias("new").join(
        old_scores.alias("old"), "account_id", "left"
    )
    return joined_df.filter("old.segment IS DISTINCT FROM new.segment").selectExpr(
        "account_id",
        "old.segment AS old_segment",
        "new.segment AS new_segment",
        "old.rfm_total AS old_total",
        "new.rfm_total AS new_total",
        "new.frequency - coalesce(old.frequency, 0) AS new_rows",
    )
